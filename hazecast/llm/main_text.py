"""Extract the main text of web pages as the highest-scoring contiguous sequence of tokens.

This follows Pasternack and Roth, "Extracting Article Text from the Web with Maximum Subsequence
Segmentation" (2009). Words have positive scores and tags have negative scores, and one linear scan
finds the best contiguous region. Adverts and other boilerplate within the region are excluded.

Token weights are learned from labelled pages: those whose author or annotator enclosed the content
in an ``article`` or ``main`` element. Each page is used twice in training, with and without that
marker, so that the weights generalise to unlabelled pages.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from hazecast.executors import Batches, map_batches
from hazecast.llm.batches import to_python_values, slice_batches
from hazecast.llm.markup import Token, tokenize_html
from hazecast.llm.texts import column_named

# Token weights keyed by (zone, role).
Weights = Mapping[tuple[str, str], float]

# Prior probability that a token of each role is main content. "furniture" roles are boilerplate.
_PRIOR_PROBABILITIES = {
    "word": 0.95,
    "link word": 0.2,
    "furniture word": 0.002,
    "inline tag": 0.99,
    "paragraph tag": 0.98,
    "list tag": 0.97,
    "link tag": 0.8,
    "box tag": 0.8,
    "container tag": 0.02,
    "inset tag": 0.9,
    "furniture tag": 0.02,
    "inner furniture tag": 0.97,
}
# Token location: inside or outside the labelled content, or on an unlabelled page.
_ZONES = ("inside", "outside", "unmarked")
_PRIOR_TOKENS = 20
_MIN_PROBABILITY = 1e-4
# Tag penalty per tenfold drop in content probability, measured in words of probability 1.
_WORDS_PER_DECADE = 10


def learn_weights(
    pages: DataFrame, html_col: str = "html", sample_pages: int = 4000
) -> Weights:
    """Learn token weights from the labelled pages in a sample of up to about ``sample_pages``.

    Token types missing from the sample keep their prior weights, so empty input is also valid.
    """
    html_df = pages.select(column_named(html_col).cast("string").alias("html"))
    sample_fraction = sample_pages / max(html_df.count(), 1)
    is_sampled = pmod(xxhash64("html"), 1 << 40) < sample_fraction * (1 << 40)
    sample_df = html_df.filter(col("html").isNotNull() & is_sampled).distinct()

    def count_tokens(batches: Batches) -> Iterator[list]:
        counts = Counter()
        for batch in slice_batches(batches, "html"):
            for page in to_python_values(batch["html"]):
                for zone, token in _generate_training_examples(tokenize_html(page)):
                    counts[zone, token.role, token.marked] += token.count
        if counts:
            yield [*map(list, zip(*counts)), list(counts.values())]

    partial_counts = map_batches(
        sample_df, count_tokens, "zone string, role string, within boolean, n long"
    )
    totals = partial_counts.groupBy("zone", "role", "within").sum("n").collect()
    return weights_from_counts(Counter({tuple(row[:3]): row[3] for row in totals}))


def weights_from_counts(counts: Counter) -> Weights:
    """Compute weights from token counts keyed by (zone, role, is main content)."""
    weights = {}
    for zone in _ZONES:
        for role, prior in _PRIOR_PROBABILITIES.items():
            if zone == "outside":
                prior = _MIN_PROBABILITY
            elif zone == "inside" and role != "furniture word":
                prior = 0.995
            n_positive = counts[zone, role, True]
            n_negative = counts[zone, role, False]
            prob = (n_positive + _PRIOR_TOKENS * prior) / (
                n_positive + n_negative + _PRIOR_TOKENS
            )
            prob = min(max(prob, _MIN_PROBABILITY), 1 - _MIN_PROBABILITY)
            is_word = role.endswith("word")
            weights[zone, role] = (
                prob if is_word else _WORDS_PER_DECADE * math.log10(prob)
            )
    return weights


def extract_main_text(
    pages: DataFrame,
    weights: Weights,
    html_col: str = "html",
    keep: Sequence[str] = ("page_id",),
) -> DataFrame:
    """Return the ``keep`` columns of each row and the main ``text`` extracted from its full page.

    Blocks are joined with line feeds, with HTML entities decoded and whitespace collapsed. The text
    is empty if the page is null, empty or has no content. Ties resolve to the earliest region.
    Rows are processed independently, so null and duplicate ids pass through.
    """
    passthrough_df = pages.select(
        *(column_named(name) for name in keep if name.lower() != "text")
    )
    html = coalesce(column_named(html_col).cast("string"), lit(""))
    passthrough_struct = struct(*map(column_named, passthrough_df.columns))
    input_df = pages.select(passthrough_struct.alias("kept"), html.alias("html"))

    def extract_text(batches: Batches) -> Iterator[list]:
        for batch in slice_batches(batches, "html"):
            yield [
                batch["kept"],
                [
                    extract_page_text(x, weights)
                    for x in to_python_values(batch["html"])
                ],
            ]

    schema = f"kept struct<{passthrough_df.schema.toDDL()}>, text string"
    return map_batches(input_df, extract_text, schema).select("kept.*", "text")


def extract_page_text(html: str, weights: Weights) -> str:
    """Return the text of the blocks that overlap the page's highest-scoring region."""
    tokens = tokenize_html(html)
    start, stop = find_max_subarray(score_tokens(tokens, weights))
    if start == stop:
        return ""
    while start > 0 and not tokens[start - 1].ends_block:
        start -= 1
    while stop < len(tokens) and not tokens[stop].ends_block:
        stop += 1
    blocks: list[list[str]] = [[]]
    for token in tokens[start:stop]:
        if token.ends_block:
            blocks.append([])
        elif token.text:
            blocks[-1].append(token.text)
    return "\n".join(
        filter(None, (" ".join("".join(block).split()) for block in blocks))
    )


def score_tokens(tokens: Sequence[Token], weights: Weights) -> list[float]:
    """Return the score of each token in a page."""
    zones = ("outside", "inside") if _is_labelled(tokens) else ("unmarked", "unmarked")
    return [token.count * weights[zones[token.marked], token.role] for token in tokens]


def find_max_subarray(scores: Iterable[float]) -> tuple[int, int]:
    """Return the bounds of the first maximum-sum subarray, or (0, 0) if no sum is positive."""
    best_sum = 0.0
    best_bounds = (0, 0)
    current_sum = 0.0
    start = 0
    for position, score in enumerate(scores):
        if current_sum <= 0:
            current_sum, start = 0.0, position
        current_sum += score
        if current_sum > best_sum:
            best_sum = current_sum
            best_bounds = (start, position + 1)
    return best_bounds


def _is_labelled(tokens: Sequence[Token]) -> bool:
    return any(
        token.marked and token.role == "word" and token.count for token in tokens
    )


def _generate_training_examples(tokens: Sequence[Token]) -> Iterator[tuple[str, Token]]:
    """Yield each token of a labelled page with its zone, then again as if it were unlabelled."""
    if not _is_labelled(tokens):
        return
    for token in tokens:
        zone = "inside" if token.marked else "outside"
        if token.role == "furniture word":
            token = token._replace(marked=False)
        yield zone, token
        # Only outer tags delimit boilerplate; nested markup must not add to an inset's penalty.
        if token.role != "inner furniture tag":
            yield "unmarked", token
