"""Default parameters of the standard jobs.

These values define the questions the jobs answer out of the box; every job
also takes them as arguments so that callers can ask other questions.
"""

# Exact spellings of "black" counted as a black car, case and spaces included.
BLACK_SPELLINGS = ("BLAC", "BK", "BK/", "BC", "BCK", "Black", "BLK.", "BK.", "BLK", "B LAC")

# Street codes of the streets whose black-car tickets are counted.
LISTED_STREETS = (34510, 10030, 34050)

# Player ids, given as strings, whose hit rates and clusters are reported.
CHOSEN_PLAYERS = ("9213345", "9861416", "9235981", "9266450")

# Number of clusters and the seed of the player-profile k-means fit.
CLUSTER_COUNT = 4
CLUSTER_SEED = 1

# Number of zones that shots are clustered into.
ZONE_COUNT = 4

# Number of hour keys in the busiest-hours ranking.
TOP_HOURS = 25

# Number of street codes in the busiest-streets ranking.
TOP_STREETS = 25

# Minutes without a ticket that end an officer's round.
ROUND_PAUSE_MINUTES = 30

# Games whose id is divisible by this number are held out when shot chances are learned.
HELD_OUT_EVERY = 5

# Weight of the squared ratings in the joint rating of shooters and defenders: a player's
# rating leans on the overall rate as if that many more attempts had gone at that rate.
RATING_RIDGE = 20.0

# Shot result that counts as a success, compared exactly.
MADE = "made"

# Decimal places of a success ratio before it is scaled to a percentage.
RATE_DIGITS = 4

# Plate values that stand for "no plate" rather than a vehicle.
PLACEHOLDER_PLATES = ("BLANKPLATE", "999")

# Width in feet of a closest-defender distance band, and the last band's start.
DEFENDER_BAND_FEET = 2
DEFENDER_BAND_LAST = 10
