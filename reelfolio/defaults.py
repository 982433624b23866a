"""Dataset constants and default parameters for the scoring model."""

from datetime import datetime, timezone

# Snapshot timestamp and year of the dataset.
AS_OF = datetime(2018, 9, 26, 7, 59, 9, tzinfo=timezone.utc)
CURRENT_YEAR = 2018

# Sentinel release year for movies with no year in the title.
MISSING_YEAR = 9999

# Bounds of the rating scale, which uses half-star increments.
MIN_RATING = 0.5
MAX_RATING = 5.0

# A movie is established above this rating count, and highly rated above this mean rating.
RATING_COUNT_THRESHOLD = 10
HIGH_RATING_THRESHOLD = 4.0

# A tag applies to a movie when its relevance exceeds this threshold.
MIN_RELEVANCE = 0.5

# A tag is funded if its mean score or mean-to-stddev ratio reaches the threshold, unless excluded.
MEAN_THRESHOLD = 7.0
RELIABILITY_THRESHOLD = 2.5
EXCLUDED_TAGS = (1099,)

# Weekly decay rate, and the weights for plays, downloads, likes and favourites.
DECAY_RATE = 8.0
ENGAGEMENT_WEIGHTS = (1, 2, 3, 4)

# Bin edges for rating counts, star ratings and popularity-weighted means.
COUNT_EDGES = (0, 10, 100, 1000, 5000, 10000, 50000)
RATING_EDGES = (0.0, 1.0, 2.0, 3.0, 4.0, 5.0)
WEIGHT_EDGES = (0.0, 2.0, 4.0, 6.0, 8.0, 10.0, 15.0)

# Supported genres; the genre analyses ignore all other labels.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Children",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Fantasy",
    "Film-Noir",
    "Horror",
    "Musical",
    "Mystery",
    "Romance",
    "Sci-Fi",
    "Thriller",
    "War",
    "Western",
)

# A genre's allocation is its mean divided by this, regardless of how many genres are reported.
GENRE_DIVISOR = 18.0

# Minimum rating for a user to count as a fan of a movie.
FAN_RATING = 4.0
