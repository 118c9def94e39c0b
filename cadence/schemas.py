"""Declared schemas and the canonical label lists of the catalog."""

from pyspark.sql import types as T

PLAYS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("duration_sec", T.IntegerType()),
    ]
)

SONGS_SCHEMA = T.StructType(
    [
        T.StructField("song_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
    ]
)

SONG_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("song_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("mood", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

CSV_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

PLAY_ARRIVALS_SCHEMA = T.StructType(
    [T.StructField("arrival_id", T.LongType()), T.StructField("received_at", T.TimestampNTZType()), *PLAYS_SCHEMA.fields]
)

PLAY_COLUMNS = [f.name for f in PLAYS_SCHEMA.fields]
SONG_COLUMNS = [f.name for f in SONGS_SCHEMA.fields]
ENRICHED_COLUMNS = ["song_id", "user_id", "timestamp", "duration_sec", "title", "artist", "genre", "mood"]

# The canonical genre spellings of the catalog, in the order the catalog lists them.
GENRES = [
    "Pop", "Rock", "Jazz", "Hip-Hop", "Classical", "Electronic", "R&B", "Country",
    "Folk", "Metal", "Reggae", "Blues", "Latin", "Soul", "Ambient",
]

# The canonical mood spellings of the catalog, in the order the catalog lists them.
MOODS = [
    "Happy", "Sad", "Energetic", "Chill", "Romantic", "Angry", "Melancholic",
    "Peaceful", "Dreamy", "Tense",
]

# Format of timestamps in the CSV exchange files.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
