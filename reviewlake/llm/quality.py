"""Quality rules judged per document and per host.

Each document is measured and tested against a few rules.  A host's failure
rate for a rule is shrunk towards the rate of all hosts with a beta prior that
is fitted to the hosts themselves, so a host with three documents is not
condemned for one of them.  A document stays if it passes the base rules and
its host passes every host rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlake.llm.expressions import WORD, whole_text, words
from reviewlake.llm.staging import stage, without

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Rules counted per host: the share of a host's documents that fail each.
HOST_RULES = {
    "short": lambda: F.col("n_words") < MIN_WORDS,
    "repetitive": lambda: 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"),
    "symbols": lambda: 10 * F.col("n_symbols") > F.col("word_chars"),
    "repeated_lines": lambda: 2 * F.col("n_dup_lines") > F.col("_lines"),
}
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measure(docs: DataFrame, text: str = "text", window: int = 3) -> DataFrame:
    """Replace ``text`` by its measures: words, characters in words, symbols,
    lines equal to an earlier one, and words inside ``window``-word runs that
    occur twice or more in the text.  A null text measures as an empty one.

    Repeated runs are found by sorting each text's runs by hash and comparing
    neighbours, so the work of a text grows with its length times its logarithm."""
    body = whole_text(F.col(text))
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD))
    rest = without(docs, text, *MEASURES, "_words", "_line_list", "_lines", "_runs")
    split = docs.select(
        *rest,
        words(F.col(text)).alias("_words"),
        lines.alias("_line_list"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
    )
    starts = F.when(F.size("_words") >= window, F.sequence(F.lit(0), F.size("_words") - window)).otherwise(
        F.array().cast("array<int>")
    )

    def run(start: Column) -> Column:
        hashed = F.xxhash64(*[F.get("_words", start + i) for i in range(window)])
        return F.struct(hashed.alias("h"), start.alias("at"))

    runs = split.select(
        *rest,
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("_line_list") - F.size(F.array_distinct("_line_list"))).cast("long").alias("n_dup_lines"),
        F.size("_line_list").cast("long").alias("_lines"),
        F.sort_array(F.transform(starts, run)).alias("_runs"),
    )

    def repeated(item: Column, k: Column) -> Column:
        same = [F.coalesce(F.get("_runs", k + step)["h"] == item["h"], F.lit(False)) for step in (-1, 1)]
        return same[0] | same[1]

    covered = F.flatten(
        F.transform(F.filter("_runs", repeated), lambda r: F.array(*[r["at"] + i for i in range(window)]))
    )
    return runs.select(
        *rest,
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        "_lines",
    )


def shrunken_rates(measured: DataFrame, host: str) -> DataFrame:
    """One row per host: its documents and, per rule, its failure rate after
    shrinking.  The prior's mean is the rate over all documents; its strength
    follows from how much more the hosts differ than chance alone explains."""
    counts = measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("documents"),
        *[F.sum(rule().cast("long")).alias(name) for name, rule in HOST_RULES.items()],
    )
    n = F.col("documents")
    totals = counts.agg(
        F.sum(n).alias("n"),
        F.count(F.lit(1)).alias("hosts"),
        *[F.sum(name).alias(f"x_{name}") for name in HOST_RULES],
        *[F.sum(F.col(name) * F.col(name) / n).alias(f"xx_{name}") for name in HOST_RULES],
    ).first()
    rates = [host, "documents"]
    for name in HOST_RULES:
        mean = (totals[f"x_{name}"] or 0) / max(totals["n"] or 0, 1)
        chance = mean * (1 - mean)
        spread = (totals[f"xx_{name}"] or 0) / max(totals["n"] or 0, 1) - mean * mean
        excess = max(spread - chance * totals["hosts"] / max(totals["n"] or 0, 1), 1e-9)
        strength = max(chance / excess - 1, 1.0)
        rates.append(((F.col(name) + mean * strength) / (n + strength)).alias(f"{name}_rate"))
    return counts.select(*rates)


def judge_documents(docs: DataFrame, host: str = "source", text: str = "text", max_host_rate: float = 0.5) -> DataFrame:
    """Measure every row of ``docs`` and judge it: ``base_failed`` by the
    document's own measures, ``host_failed`` when more than ``max_host_rate``
    of its host's documents fail a rule after shrinking, ``kept`` when neither
    holds.  Columns of ``docs`` other than the text are carried along.  Rows
    without a host form one host; repeated rows are judged alike."""
    own = (*MEASURES, "base_failed", "host_failed", "kept")
    measured = stage(measure(docs.select(*without(docs, *own)), text), "quality")
    rates = shrunken_rates(measured, host)
    verdicts = rates.select(
        F.col(host).alias("_host"),
        F.greatest(*[F.col(f"{name}_rate") for name in HOST_RULES], F.lit(0.0)).alias("_rate"),
    )
    base_failed = HOST_RULES["short"]() | HOST_RULES["repetitive"]()
    return (
        measured.join(stage(verdicts, "quality_hosts"), F.col(host).eqNullSafe(F.col("_host")), "left")
        .withColumn("base_failed", base_failed)
        .withColumn("host_failed", F.col("_rate") > max_host_rate)
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
        .drop("_host", "_rate", "_lines")
    )
