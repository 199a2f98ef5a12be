"""Quality rules judged for whole hosts: a host whose documents mostly break a rule loses them all.

Rules are ratios of plain counts of a text.  Their failures are summed per host, and each host's
failure rate is drawn towards that of all hosts by a beta prior fitted to the hosts themselves, so
that a few bad documents do not condemn a small host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.tables import stored

#: Besides the space, words end at tab, line feed, vertical tab, form feed and carriage return.
_BREAKS = "\t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: What a document must not do, over the columns of :func:`measure_texts`.
BASE_RULES = {"short": "n_words < 50", "repetitive": "100 * n_repeat_words > 50 * n_words"}
HOST_RULES = BASE_RULES | {"symbols": "10 * n_symbols > n_words", "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
                           "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words"}


def _without(text: str, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure_texts(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of the whole ``text`` of each row, beside the columns named in ``keep``; null is empty.

    n_words and word_chars (their characters), n_symbols, n_lines with a word, n_dup_lines (equal to
    an earlier line) and n_repeat_words: words in runs of three words that occur twice or more.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.translate(x, " " + _BREAKS, "") != "")
    words = F.filter(F.split(F.translate("text", _BREAKS, " " * len(_BREAKS)), " "), lambda w: w != "")
    counted = docs.select(*keep, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).select(
        *keep, F.length(_without("text", " " + _BREAKS)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without("text", SYMBOLS))).cast("long").alias("n_symbols"),
        lines.alias("_lines"), words.alias("_words"))
    # Runs of three words by hash and place; equal ones are neighbours once sorted.
    runs = F.filter(F.transform("_words", lambda w, i: F.struct(
        F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)).alias("run"), i.alias("at"))),
        lambda x: x["at"] < F.size("_words") - 2)
    sorted_runs = counted.select("*", F.sort_array(runs).alias("_runs"))
    repeated = F.filter("_runs", lambda x, i: (x["run"] == F.get("_runs", i + 1)["run"])
                        | (i > 0) & (x["run"] == F.get("_runs", F.greatest(i - 1, F.lit(0)))["run"]))
    places = F.sort_array(F.transform(repeated, lambda x: x["at"]))
    start = F.struct(F.lit(0).alias("reach"), F.lit(0).cast("long").alias("words"))
    covered = F.aggregate(places, start, lambda a, at: F.struct(
        (at + 3).alias("reach"), (a["words"] + at + 3 - F.greatest(at, a["reach"])).alias("words")), lambda a: a["words"])
    return sorted_runs.select(
        *keep, F.size("_words").cast("long").alias("n_words"), "word_chars", "n_symbols",
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"))


def host_rates(measured: DataFrame, rules: dict[str, str] = HOST_RULES) -> DataFrame:
    """Failure rate of each host and rule, shrunk by a beta prior with the mean and spread of all hosts.

    ``measured`` has a row per document with its ``host``; a null host is one of its own.  Where hosts
    differ no more than chance explains, each gets the common rate.
    """
    hosts = stored(measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), *(F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items())), "hosts")
    sums = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"), *(
        F.struct(F.sum(name).alias("failed"), F.sum(F.col(name) * F.col(name) / F.col("n_docs")).alias("squares")).alias(name)
        for name in rules)).first()

    def shrunk(name: str) -> Column:
        if not sums.docs:
            return F.lit(0.0)
        mean = sums[name].failed / sums.docs
        chance = mean * (1 - mean)
        # Spread between hosts beyond that of samples of their sizes.
        spread = sums[name].squares / sums.docs - mean * mean - chance * sums.hosts / sums.docs
        if spread <= 0:
            return F.lit(mean)
        strength = max(chance / spread - 1, 0.0)
        return (F.col(name) + strength * mean) / (F.col("n_docs") + strength)

    return hosts.select("host", "n_docs", *(shrunk(name).alias(name) for name in rules))


def judge_by_host(docs: DataFrame, host: str = "source", rules: dict[str, str] = HOST_RULES,
                  max_rate: float = 0.5) -> DataFrame:
    """Measure ``docs`` (doc_id, text and the column ``host``) and judge them with their hosts.

    Returns per row doc_id, host, the counts of :func:`measure_texts`, ``base_failed`` (the document
    breaks a rule of ``BASE_RULES``) and ``host_failed``: more than ``max_rate`` of the host's documents
    are expected to break one of ``rules``.  Other columns of ``docs`` are ignored.
    """
    measured = stored(measure_texts(docs.select("doc_id", "text", F.col(host).alias("host")), "doc_id", "host"), "measures")
    worst = F.greatest(*rules, F.lit(0.0))
    failed = stored(host_rates(measured, rules).where(worst > max_rate).select(F.col("host").alias("_host"), F.lit(True).alias("_failed")),
                    "failed-hosts")
    return measured.join(failed, F.col("host").eqNullSafe(F.col("_host")), "left").select(
        *measured.columns, F.expr(" OR ".join(f"({rule})" for rule in BASE_RULES.values())).alias("base_failed"),
        F.coalesce("_failed", F.lit(False)).alias("host_failed"))
