"""Default parameters of the rating study. Jobs take them as keyword arguments."""

# Reviews written before this year form the training set; the rest form the validation set.
CUTOFF_YEAR = 2014

# Number of buckets that terms are hashed into.
HASH_WIDTH = 1 << 20

# Skip-gram training: vector size, context window, minimum word count and initial learning rate.
VECTOR_SIZE = 100
CONTEXT_WINDOW = 5
MIN_WORD_COUNT = 5
SKIP_GRAM_RATE = 0.025

# Similarity search: the query word and the number of nearest neighbours to return.
QUERY_WORD = "pet"
NEIGHBOURS = 40

# Word clustering by k-means.
NUM_CLUSTERS = 2000
KMEANS_STARTS = 5
KMEANS_ITERATIONS = 50

# Gradient descent: iteration limits and candidate step sizes for each feature representation.
DESCENT_ITERATIONS = 5000
RAW_TFIDF_ITERATIONS = 1000
RAW_TFIDF_STEPS = (0.01, 0.1, 1.0, 10.0, 100.0)
UNIT_TFIDF_STEPS = (0.01, 0.1, 1.0, 1.5, 2.0)
EMBEDDING_STEPS = (0.01, 0.1, 1.0, 1.5, 2.0, 3.0, 5.0, 10.0, 15.0)
HISTOGRAM_STEPS = (
    0.01,
    0.1,
    1.0,
    1.5,
    2.0,
    3.0,
    5.0,
    10.0,
    15.0,
    50.0,
    100.0,
    500.0,
    1000.0,
)

# Random forests: tree counts to compare, default tree count, and the depth and bin count of each tree.
FOREST_SIZES = (10, 50, 100, 500, 1000)
NUM_TREES = 100
TREE_DEPTH = 4
TREE_BINS = 32

# Seed for all random operations.
SEED = 50

# Scores equal to this many decimals are treated as ties, so summation order cannot change a ranking.
TIE_DECIMALS = 9
