"""cadence: listening analytics on Spark.

Operators take DataFrames of a play log (user_id, song_id, timestamp,
duration_sec) and a song catalog (song_id, title, artist, genre, mood) and
return lazy DataFrames. Nothing is collected to the driver; every result is a
Spark plan that scales with the cluster.
"""

__version__ = "0.1.0"
