"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good (1), bad (-1) or
abstains (0). A rule that merely finds no defect of its own kind abstains: it says
nothing about the others. No rule is trusted outright: expectation-maximisation estimates
how often each rule is right from how the rules agree with each other over the
whole corpus, and a document is kept when the posterior probability that it is
good, given its votes and those accuracies, reaches one half.

Everything is built-in Spark expressions. The corpus is read once; the measures
of each document (a few numbers) are stored, and the estimation works on counts
of vote patterns, of which there are at most ``3 ** len(RULES)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_path
from strata.tables import load_table

# Characters between words: space, tab, line feed, vertical tab, form feed, return.
SEPARATORS = " \t\n\x0b\x0c\r"
SEPARATOR_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
# A word of letters, inner apostrophes and hyphens, with punctuation around it at most.
PLAIN_WORD = r"(?<!\S)[\"'“‘«(\[¿¡]*+\p{L}[\p{L}\p{M}'’-]*+[.,;:!?…)\]»”\"]*+(?!\S)"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_ROUNDS = 25
TOLERANCE = 1e-4


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _bad(defect: Column) -> Column:
    return F.when(defect, -1).otherwise(0)


def rules() -> dict[str, Column]:
    """The votes, by rule name, over the columns of ``text_measures``."""
    length = _ratio("word_chars", "n_words")
    plain = _ratio("n_plain_words", "n_words")
    return {
        "word_length": _bad((length < 2.5) | (length > 12)),
        "symbols": _bad(_ratio("n_symbols", "n_words") > 0.1),
        "repeated_words": _bad(_ratio("n_repeat_words", "n_words") > 0.3),
        "repeated_lines": _bad(_ratio("n_dup_lines", "n_lines") > 0.3),
        "capitals": _bad(_ratio("n_capitals", "word_chars") > 0.3),
        "exclamations": _bad(_ratio("n_shouts", "n_words") > 0.2),
        "variety": _bad(_ratio("n_distinct_words", "n_words") < 0.2),
        "plain_words": F.when(plain < 0.6, -1).when(plain > 0.8, 1).otherwise(0),
    }


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of counts per document.

    ``n_repeat_words`` counts words inside three-word windows that occur at
    least twice in the text. Window hashes are compared first; only texts in
    which one repeats sort their windows, so the cost stays n log n however
    long or repetitive a text is. A null text counts as an empty one."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, F.lit(SEPARATORS))
    base = docs.select(
        F.col(id_col).alias(id_col), text.alias("_text"),
        F.when(trimmed == "", F.array().cast("array<string>"))
         .otherwise(F.split(trimmed, SEPARATOR_RUN)).alias("_words"),
        F.filter(F.split(text, "\n"),
                 lambda line: F.btrim(line, F.lit(SEPARATORS)) != "").alias("_lines"))
    hashed = base.select(
        "*", F.when(F.size("_words") >= 3, F.transform(
            F.sequence(F.lit(0), F.size("_words") - 3),
            lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1),
                                 F.get("_words", i + 2)))).alias("_windows"))
    repeated = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = hashed.withColumn("_ordered", F.when(repeated, F.sort_array(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    starts = F.transform(
        F.filter("_ordered", lambda x, j: (F.get("_ordered", j - 1)["h"] == x["h"])
                 | F.coalesce(F.get("_ordered", j + 1)["h"] == x["h"], F.lit(False))),
        lambda x: x["i"])
    covered = F.aggregate(
        F.sort_array(starts), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + 3 - F.greatest(a["end"] - p, F.lit(0))).alias("n"),
                              (p + 3).alias("end")),
        lambda a: a["n"])
    count = lambda pattern: F.regexp_count("_text", F.lit(pattern))
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": count(SYMBOLS),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(covered, F.lit(0)),
        "n_capitals": count(r"\p{Lu}"),
        "n_shouts": count("!"),
        "n_plain_words": count(PLAIN_WORD),
        "n_distinct_words": F.size(F.array_distinct("_words")),
    }
    return ordered.select(id_col, *[c.cast("long").alias(n) for n, c in counts.items()])


def _posterior(prior: float, accuracy: dict[str, float]) -> Column:
    """Probability that a document is good given its votes."""
    good, bad = F.lit(prior), F.lit(1.0 - prior)
    for name, a in accuracy.items():
        vote = F.col(f"vote_{name}")
        good = good * F.when(vote == 1, a).when(vote == -1, 1.0 - a).otherwise(1.0)
        bad = bad * F.when(vote == -1, a).when(vote == 1, 1.0 - a).otherwise(1.0)
    return good / (good + bad)


def estimate_accuracies(votes: DataFrame, names: list[str]) -> tuple[float, dict[str, float]]:
    """Share of good documents and accuracy of each rule, by
    expectation-maximisation over the counts of vote patterns.

    Accuracies stay between 0.55 and 0.99: a rule is assumed to be right more
    often than wrong, which also fixes which of the two classes is the good one.
    An empty table gives the starting values."""
    columns = [f"vote_{n}" for n in names]
    patterns = votes.groupBy(*columns).agg(F.count("*").alias("_n")).persist()
    prior, accuracy = 0.7, dict.fromkeys(names, 0.8)
    for _ in range(MAX_ROUNDS):
        weighted = patterns.withColumn("_p", _posterior(prior, accuracy))
        right = {n: F.sum(F.col("_n") * F.when(F.col(f"vote_{n}") == 1, F.col("_p"))
                          .when(F.col(f"vote_{n}") == -1, 1 - F.col("_p")).otherwise(0.0))
                 for n in names}
        cast = {n: F.sum(F.col("_n") * F.abs(f"vote_{n}")) for n in names}
        row = weighted.agg(F.sum("_n").alias("_all"), F.sum(F.col("_n") * F.col("_p")).alias("_good"),
                           *[c.alias(f"r_{n}") for n, c in right.items()],
                           *[c.alias(f"c_{n}") for n, c in cast.items()]).first()
        if not row["_all"]:
            break
        new_prior = min(0.99, max(0.01, row["_good"] / row["_all"]))
        new = {n: min(0.99, max(0.55, (row[f"r_{n}"] + 1.6) / (row[f"c_{n}"] + 2.0))) for n in names}
        change = max(abs(new_prior - prior), *(abs(new[n] - accuracy[n]) for n in names))
        prior, accuracy = new_prior, new
        if change < TOLERANCE:
            break
    patterns.unpersist()
    return prior, accuracy


def score_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  min_words: int = MIN_WORDS,
                  max_repeat_percent: int = MAX_REPEAT_PERCENT) -> DataFrame:
    """Measures, votes, ``quality`` (posterior probability) and ``kept`` for
    every row of ``docs``.

    ``base_failed`` marks texts of fewer than ``min_words`` words and texts of
    which more than ``max_repeat_percent`` percent of the words repeat; they are
    never kept. Null and empty texts fail it. Repeated rows and rows without an
    id are judged like any other; other columns are ignored."""
    store = scratch_path(docs.sparkSession, "text-measures")
    text_measures(docs, id_col, text_col).write.parquet(store)
    measures = docs.sparkSession.read.parquet(store)
    votes = measures.withColumns({f"vote_{n}": v for n, v in rules().items()})
    prior, accuracy = estimate_accuracies(votes, list(rules()))
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (votes.withColumn("quality", _posterior(prior, accuracy))
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5)))


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    scored = score_quality(load_table(spark, data_dir, "documents"))
    return scored.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", "kept", "quality")
