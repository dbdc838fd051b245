"""Tree ensembles: input features, hyperparameters, training, validation and persistence."""
