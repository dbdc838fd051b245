"""Settings for small, fast tree ensembles, used to test code that depends on the models."""

from hazecast.models.settings import Boosting, Forest
from hazecast.schema import POLLUTANTS

FAST_BOOSTING = Boosting(n_trees=2, learning_rate=0.8, max_depth=3)
FAST_MODEL_SETTINGS = {
    **dict.fromkeys(POLLUTANTS, FAST_BOOSTING),
    "pm10": Forest(n_trees=4, max_depth=5),
}
