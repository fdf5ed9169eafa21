"""Fixed schemas of the raw inputs. Passing a schema avoids an inference pass
over the data and lets the scan read only the columns a job uses."""

from pyspark.sql import types as T

# The 21 fields of a crawled forum comment record.
COMMENT_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("subreddit_id", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("score", T.LongType()),
    T.StructField("ups", T.LongType()),
    T.StructField("downs", T.LongType()),
    T.StructField("controversiality", T.LongType()),
    T.StructField("gilded", T.LongType()),
    T.StructField("created_utc", T.StringType()),
    T.StructField("retrieved_on", T.LongType()),
    T.StructField("edited", T.StringType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("score_hidden", T.BooleanType()),
    T.StructField("distinguished", T.StringType()),
    T.StructField("author_flair_css_class", T.StringType()),
    T.StructField("author_flair_text", T.StringType()),
    T.StructField("link_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("parent_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

COMMENT_COLUMNS = [f.name for f in COMMENT_SCHEMA.fields]

# Daily weather station readings, headerless CSV.
OBSERVATION_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("observation", T.StringType()),
    T.StructField("value", T.IntegerType()),
    T.StructField("mflag", T.StringType()),
    T.StructField("qflag", T.StringType()),
    T.StructField("sflag", T.StringType()),
    T.StructField("obstime", T.StringType()),
])

# Colour-naming answers, headerless CSV.
COLOUR_SCHEMA = T.StructType([
    T.StructField("R", T.IntegerType()),
    T.StructField("G", T.IntegerType()),
    T.StructField("B", T.IntegerType()),
    T.StructField("word", T.StringType()),
    T.StructField("confidence", T.StringType()),
])

# Daily maximum temperature per station, headerless CSV.
TMAX_SCHEMA = T.StructType([
    T.StructField("station", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("latitude", T.FloatType()),
    T.StructField("longitude", T.FloatType()),
    T.StructField("elevation", T.FloatType()),
    T.StructField("tmax", T.FloatType()),
])

# Messages of a stream topic as a broker delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
])
