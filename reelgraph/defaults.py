"""Default parameters for data preparation, model training and evaluation."""

# Rating scale, train/test splitting and data cleaning.
RATING_RANGE = (1, 5)
SEED = 16
TRAIN_PERCENT = 80
FOLDS = 5
HOLDOUT_RANGES = {"a": (1, 10), "b": (11, 20)}
MIN_ITEMS_PER_USER = 20

# Graph model. DEGREE_EPSILON is added to each node degree before taking the inverse square root.
DIMENSIONS = 64
LAYERS = 3
DEGREE_EPSILON = 1e-9

# Training. L2_PENALTY multiplies half the squared norm of a triple's three layer-0 embeddings.
LEARNING_RATE = 0.005
EPOCHS = 30
BATCH_SIZE = 1024
L2_PENALTY = 0.0001
ADAM_EPSILON = 1e-8

# Number of recommendations per list (top-k).
LIST_LENGTH = 10
