"""Document quality by rules, with a verdict on each host.

Every document is measured by cheap text rules. Failures are then counted per
host, and each host's failure rate is shrunk towards the corpus by a beta
prior fitted to the rates of all hosts, so a host with three documents is not
condemned by two of them. Documents of hosts that mostly fail are rejected
too, whatever their own measures say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from giftlens.llm.staging import fresh_name, read, stage

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_HOST_FAILURE = 0.5


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(documents: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """``documents`` with a struct column ``into`` of measures of the text.

    Words are runs of characters other than ASCII white space. ``base_failed``
    marks fewer than ``MIN_WORDS`` words, or more than half of the words lying
    in three-word windows that occur twice or more in the document. A null
    text has no words and fails. A column named ``into`` is replaced.
    """
    hashes, windows, repeats = (fresh_name(documents, n) for n in ("hashes", "windows", "repeats"))
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: _without(line, SPACES) != "")
    words = F.array_remove(F.split(F.translate(body, SPACES, " " * len(SPACES)), " "), "")
    measures = F.struct(
        F.length(_without(body, SPACES)).cast("long").alias("word_chars"),
        (F.length(body) - F.length(_without(body, SYMBOLS))).cast("long").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
    )
    # Each step is a projection of its own, as lambdas below read the array before them at many places.
    hashed = documents.withColumns({into: measures, hashes: F.transform(words, lambda w: F.xxhash64(w))})
    starts = F.filter(F.sequence(F.lit(0), F.size(hashes)), lambda i: i + 2 < F.size(hashes))
    windowed = hashed.withColumn(windows, F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[F.get(F.col(hashes), i + k) for k in range(3)]).alias("hash"), i.alias("start")))))
    # Once sorted, equal windows are neighbours.
    repeated = windowed.withColumn(repeats, F.sort_array(F.transform(
        F.filter(windows, lambda w, k: (w["hash"] == F.get(F.col(windows), k - 1)["hash"])
                 | (w["hash"] == F.get(F.col(windows), k + 1)["hash"])),
        lambda w: w["start"])))
    # A repeated window adds the words up to the next repeated one, three at most.
    covered = F.aggregate(
        F.transform(repeats, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(F.col(repeats), k + 1) - p, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    counted = repeated.withColumn(into, F.struct(
        F.size(hashes).cast("long").alias("n_words"), F.col(f"{into}.*"), covered.alias("n_repeat_words")))
    n_words, n_repeated = F.col(into)["n_words"], F.col(into)["n_repeat_words"]
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEAT_PERCENT * n_words)
    return counted.withColumn(into, F.col(into).withField("base_failed", failed)).drop(hashes, windows, repeats)


def host_failure_rates(measured: DataFrame, host: str, into: str = "quality") -> DataFrame:
    """Per host, ``host_failure``: its share of failed documents, shrunk by a beta prior.

    The prior has the corpus rate as its mean; its strength comes from how far
    the hosts' rates scatter beyond what chance gives for their sizes.
    Documents without a host belong to none.
    """
    hosts = stage(measured.filter(F.col(host).isNotNull()).groupBy(F.col(host).alias("host")).agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col(into)["base_failed"]).alias("failed")), "hosts")
    share = F.col("failed") / F.col("documents")
    k, n, failed, spread, squares = hosts.agg(
        F.count(F.lit(1)), F.sum("documents"), F.sum("failed"), F.sum(share * F.col("failed")),
        F.sum(F.col("documents").cast("double") ** 2)).first()
    if not k:
        return hosts.select("host", F.lit(0.0).alias("host_failure"))
    mean = failed / n
    chance, room = mean * (1 - mean), n - squares / n - (k - 1)
    scatter = ((spread - failed * mean) / chance - (k - 1)) / room if chance and room > 0 else 0.0
    strength = 1 / min(max(scatter, 1e-3), 0.5) - 1
    return hosts.select("host", ((F.col("failed") + mean * strength) / (F.col("documents") + strength)).alias("host_failure"))


def judge(documents: DataFrame, text: str | None = "text", host: str = "source", into: str = "quality") -> DataFrame:
    """``documents`` with ``into``: the measures, ``host_failure`` and the verdict ``kept``.

    A document stays when it passes its own rules and its host's failure rate
    is at most ``MAX_HOST_FAILURE``. Documents without a host are judged by
    their own rules alone. With ``text=None`` the measures are there already.
    """
    measured = stage(documents if text is None else measure(documents, text, into), "measured")
    key, rate = fresh_name(measured, "host"), fresh_name(measured, "host_failure")
    rates = host_failure_rates(measured, host, into).toDF(key, rate)
    judged = measured.join(rates, F.col(host) == F.col(key), "left")
    host_failure = F.coalesce(F.col(rate), F.lit(0.0))
    kept = ~F.col(into)["base_failed"] & (host_failure <= MAX_HOST_FAILURE)
    return judged.withColumn(into, F.col(into).withField("host_failure", host_failure).withField("kept", kept)).drop(key, rate)


def keep_good(documents: DataFrame, text: str = "text", host: str = "source") -> DataFrame:
    """The documents that ``judge`` keeps, columns unchanged."""
    verdict = fresh_name(documents, "quality")
    return judge(documents, text, host, verdict).filter(F.col(verdict)["kept"]).select(documents.columns)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for every document of the corpus."""
    measured = measure(read(spark, data_dir, "documents", "doc_id", "source", "text")).drop("text")
    return judge(measured, text=None).select("doc_id", "quality.*")
