"""Daily maximum-temperature jobs: previous-day features, boosted-tree
models, evaluation, feature importances and next-day forecasts.

The feature step is an MLlib ``SQLTransformer`` (a self-join of the readings
on station and the previous calendar day) saved inside the model, so a saved
model takes raw ``(station, date, latitude, longitude, elevation, tmax)``
rows. Features are built on the whole table before the train/validation
split, so no pair is lost to the split.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.tables import load_table

SPLIT_SEED = 42
TRAIN_SHARE = 0.75
FEATURES = ["latitude", "longitude", "elevation", "day_of_year", "yesterday_tmax"]
FEATURES_NO_YESTERDAY = FEATURES[:4]

# Feature rows: every reading is also moved one day forward, where it meets the
# same station's reading of that day.
TMAX_FEATURES_STATEMENT = """
WITH moved AS (SELECT station, date_add(date, 1) AS date, tmax AS yesterday_tmax FROM __THIS__)
SELECT station, date, latitude, longitude, elevation, tmax, dayofyear(date) AS day_of_year,
       yesterday_tmax
FROM __THIS__ JOIN moved USING (station, date)
"""

DAY_OF_YEAR_STATEMENT = "SELECT *, dayofyear(date) AS day_of_year FROM __THIS__"


def feature_step() -> SQLTransformer:
    return SQLTransformer(statement=TMAX_FEATURES_STATEMENT)


def tmax_features(tmax: DataFrame) -> DataFrame:
    """``(station, date, latitude, longitude, elevation, tmax, day_of_year,
    yesterday_tmax)``; repeated station-days multiply pairs."""
    return feature_step().transform(tmax)


TMAX_FEATURES_SQL = TMAX_FEATURES_STATEMENT.replace("__THIS__", "tmax").replace(
    "dayofyear(date)", "CAST(dayofyear(date) AS INTEGER)").replace(
    "date_add(date, 1)", "CAST(date + INTERVAL 1 DAY AS DATE)")


def run_tmax_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return tmax_features(load_table(spark, data_dir, "tmax"))


def tmax_previous_reading(tmax: DataFrame) -> DataFrame:
    """``(station, date, tmax, prev_date, prev_tmax, gap_days)``: each
    station-day (largest tmax of repeats) with the station's previous reading.

    The window is partitioned by station over at most one row per calendar
    day, so a partition is bounded by the number of days covered."""
    daily = tmax.groupBy("station", "date").agg(F.max("tmax").alias("tmax"))
    w = Window.partitionBy("station").orderBy("date")
    prev_date = F.lag("date").over(w)
    return daily.select("station", "date", "tmax", prev_date.alias("prev_date"),
                        F.lag("tmax").over(w).alias("prev_tmax"),
                        F.datediff("date", prev_date).alias("gap_days"))


TMAX_PREVIOUS_READING_SQL = """
WITH d AS (SELECT station, date, MAX(tmax) AS tmax FROM tmax GROUP BY station, date)
SELECT station, date, tmax, lag(date) OVER w AS prev_date, lag(tmax) OVER w AS prev_tmax,
       CAST(date - lag(date) OVER w AS INTEGER) AS gap_days
FROM d WINDOW w AS (PARTITION BY station ORDER BY date)
"""


def run_tmax_previous_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    return tmax_previous_reading(load_table(spark, data_dir, "tmax"))


# --- models -----------------------------------------------------------------

def heat_waves(tmax: DataFrame, margin: float = 5.0, min_days: int = 5) -> DataFrame:
    """``(station, started, ended, days, peak, above)``: runs of at least ``min_days`` days in
    a row that were hotter than the station's normal by more than ``margin`` degrees.

    The normal is the mean of the station's days in that calendar month over all years;
    ``above`` is the mean excess over it. Of repeated readings of a day the greatest counts;
    rows without a date or a finite temperature are left out. The comparison multiplies by the
    number of days, as a mean would be rounded."""
    month, station = Window.partitionBy("station", F.month("date")), Window.partitionBy("station")
    daily = (tmax.where("date is not null and abs(tmax) < float('infinity')")
             .groupBy("station", "date").agg(F.max("tmax").alias("tmax"))
             .repartition("station")  # serves both windows; a station has one row a day
             .withColumns({"total": F.sum("tmax").over(month), "n": F.count("*").over(month)}))
    hot = (daily.where(F.col("tmax").cast("double") * F.col("n") - F.col("total") > F.lit(margin) * F.col("n"))
           .withColumn("run", F.date_sub("date", F.row_number().over(station.orderBy("date")))))
    return (hot.groupBy("station", "run")
            .agg(F.min("date").alias("started"), F.max("date").alias("ended"),
                 F.count("*").cast("int").alias("days"), F.max("tmax").alias("peak"),
                 F.avg(F.col("tmax") - F.col("total") / F.col("n")).alias("above"))
            .where(F.col("days") >= min_days).drop("run"))


HEAT_WAVES_SQL = """
WITH d AS (SELECT station, date, MAX(tmax) AS t FROM tmax
           WHERE isfinite(tmax) AND date IS NOT NULL GROUP BY ALL),
n AS (SELECT station, month(date) AS month, SUM(CAST(t AS DOUBLE)) AS total, COUNT(*) AS n FROM d GROUP BY ALL),
hot AS (SELECT d.station, date, t, t - total / n AS above,
               date - CAST(row_number() OVER (PARTITION BY d.station ORDER BY date) AS INTEGER) AS run
        FROM d JOIN n ON d.station IS NOT DISTINCT FROM n.station AND month(date) = month
        WHERE n * CAST(t AS DOUBLE) - total > 5 * n)
SELECT station, MIN(date) AS started, MAX(date) AS ended, CAST(COUNT(*) AS INTEGER) AS days,
       MAX(t) AS peak, AVG(above) AS above
FROM hot GROUP BY station, run HAVING COUNT(*) >= 5
"""


def run_heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_waves(load_table(spark, data_dir, "tmax"))


def _gbt() -> GBTRegressor:
    return GBTRegressor(featuresCol="features", labelCol="tmax", maxIter=10, maxDepth=5,
                        stepSize=0.1, lossType="squared", seed=SPLIT_SEED)


def regression_scores(predictions: DataFrame, label: str = "tmax") -> DataFrame:
    """``(r2, rmse)`` of ``prediction`` against ``label`` in one pass."""
    err = F.col("prediction") - F.col(label)
    stats = predictions.agg(F.avg(err * err).alias("mse"), F.var_pop(label).alias("var"))
    return stats.select((F.lit(1.0) - F.try_divide(F.col("mse"), F.col("var"))).alias("r2"),
                        F.sqrt("mse").alias("rmse"))


def split_rows(rows: DataFrame, seed: int = SPLIT_SEED,
               share: float = TRAIN_SHARE) -> tuple[DataFrame, DataFrame]:
    """Training and validation rows. A seeded hash of the whole row picks its side,
    so it stays there however the rows are partitioned or recomputed; equal rows
    fall on the same side."""
    draw = F.pmod(F.xxhash64(F.lit(seed), *rows.columns), F.lit(1 << 20))
    return rows.where(draw < share * (1 << 20)), rows.where(draw >= share * (1 << 20))


def train_tmax_model(tmax: DataFrame, model_path: str | None = None,
                     use_yesterday: bool = True, seed: int = SPLIT_SEED
                     ) -> tuple[PipelineModel, DataFrame]:
    """Fit boosted trees (10 iterations, depth 5, step 0.1, squared loss) on
    a seeded 75% of the feature rows; return the model (feature step
    included) and ``(r2, rmse)`` on the other 25%. Saved to ``model_path``,
    overwriting, when given."""
    if use_yesterday:
        step, cols = feature_step(), FEATURES
    else:
        step, cols = SQLTransformer(statement=DAY_OF_YEAR_STATEMENT), FEATURES_NO_YESTERDAY
    rows = step.transform(tmax)
    train, valid = split_rows(rows, seed)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=cols, outputCol="features"),
                              _gbt()]).fit(train)
    model = PipelineModel(stages=[step] + fitted.stages)
    if model_path:
        model.write().overwrite().save(model_path)
    return model, regression_scores(fitted.transform(valid))


def _trained(spark: SparkSession, data_dir: str, use_yesterday: bool = True
             ) -> tuple[str, DataFrame]:
    path = scratch_path(spark, "tmax-model")
    _, scores = train_tmax_model(load_table(spark, data_dir, "tmax"), path, use_yesterday)
    return path, scores


def run_train_tmax_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trained(spark, data_dir)[1]


def run_train_tmax_model_no_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    return _trained(spark, data_dir, use_yesterday=False)[1]


def evaluate_tmax_model(model: PipelineModel, tmax: DataFrame) -> DataFrame:
    """``(r2, rmse)`` of a saved model over every feature row of ``tmax``."""
    return regression_scores(model.transform(tmax))


def run_evaluate_tmax_model(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = _trained(spark, data_dir)
    return evaluate_tmax_model(PipelineModel.load(path), load_table(spark, data_dir, "tmax"))


def feature_importances(model: PipelineModel) -> DataFrame:
    """``(feature, importance)``: the tree ensemble's normalised importances."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    trees = model.stages[-1]
    values = trees.featureImportances.toArray().tolist()
    spark = SparkSession.getActiveSession()
    return spark.createDataFrame(list(zip(assembler.getInputCols(), values)),
                                 "feature string, importance double")


def run_tmax_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = _trained(spark, data_dir)
    return feature_importances(PipelineModel.load(path))


def forecast_tomorrow(model: PipelineModel, tmax: DataFrame) -> DataFrame:
    """``(station, date, prediction)``: each station's forecast for the day
    after its latest reading D.

    One row of D per station (its metadata and tmax) and a row for D + 1
    without a reading are fed to the model's own feature step, which pairs
    them exactly as in training."""
    latest = tmax.groupBy("station").agg(F.max(F.struct(
        "date", "tmax", "latitude", "longitude", "elevation")).alias("r"))
    last_day = latest.select("station", F.col("r.date").alias("date"),
                             "r.latitude", "r.longitude", "r.elevation", "r.tmax")
    next_day = last_day.select("station", F.date_add("date", 1).alias("date"),
                               "latitude", "longitude", "elevation",
                               F.lit(None).cast("float").alias("tmax"))
    scored = model.transform(last_day.unionByName(next_day))
    return scored.select("station", "date", "prediction")


def run_forecast_tomorrow(spark: SparkSession, data_dir: str) -> DataFrame:
    path, _ = _trained(spark, data_dir)
    return forecast_tomorrow(PipelineModel.load(path), load_table(spark, data_dir, "tmax"))


# --- tests on later years ---------------------------------------------------

def backtest_tmax_model(tmax: DataFrame) -> DataFrame:
    """``(year, trained, tested, r2, rmse, naive_rmse)``: for every year, a model fitted to all
    feature rows before it and scored on the year's own, beside the error of repeating
    yesterday's temperature. The first year has nothing to learn from and no row.

    Features are built once, on the whole table, and stored by year, so each fit reads
    only the years that it may know."""
    spark = tmax.sparkSession
    store = scratch_path(spark, "tmax-features")
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(tmax_features(tmax))
    by_year = rows.select(F.year("date").alias("year"), "features", "tmax", "yesterday_tmax")
    by_year.write.partitionBy("year").parquet(store)
    stored = spark.read.schema(by_year.schema).parquet(store)
    sizes = stored.groupBy("year").count().orderBy("year").collect()
    report, trained = [], 0
    for year, tested in sizes:
        if trained:
            scored = _gbt().fit(stored.where(F.col("year") < year)).transform(stored.where(F.col("year") == year))
            naive = F.col("yesterday_tmax") - F.col("tmax")
            scores = regression_scores(scored).first()
            report.append((year, trained, tested, scores["r2"], scores["rmse"],
                           scored.agg(F.sqrt(F.avg(naive * naive))).first()[0]))
        trained += tested
    return spark.createDataFrame(
        report, "year int, trained long, tested long, r2 double, rmse double, naive_rmse double")


def run_backtest_tmax_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest_tmax_model(load_table(spark, data_dir, "tmax"))
