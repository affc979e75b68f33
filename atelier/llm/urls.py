"""Accept or reject URLs by rules and, where none fits, by two character models.

The URLs that a rule accepts or rejects each train a Markov model over
characters. A character's probability after the longest preceding context is
smoothed with that after the next shorter one, so contexts are as long as the
data supports. A URL is judged by the difference of its log-likelihoods under
the two models per character, against the threshold that best separates the
URLs that the rules decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from atelier.session import run_dir

#: Counts of character runs are kept in a table of fixed size, by a hash.
CELLS = 1 << 16
ORDER = 4
_SMOOTHING = 2.0

Rules = dict[str, str]


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: str = "url") -> Column:
    """The lower-cased part after the first ``://`` up to ``/``, ``?``, ``#`` or the end; else empty."""
    return lower_ascii(F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit("")))


def url_path(url: str = "url") -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: Rules, host: Column, path: Column) -> Column:
    """The longest rule, like ``example.net/en/``, whose host or a subdomain of it the URL has, and whose path it starts with."""
    tests = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        domain, slash, start = rule.partition("/")
        tests.append(F.when(((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _cell(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(CELLS)).cast("int")


def _counts(known: DataFrame) -> DataFrame:
    """One row: how often each character run of up to ``ORDER + 1`` occurs in accepted and rejected texts, by cell."""
    at = F.explode(F.sequence(F.lit(ORDER + 1), F.length("text"))).alias("at")
    runs = F.array(*(_cell(F.substring(F.col("text"), F.col("at") - F.lit(k - 1), F.lit(k))) for k in range(1, ORDER + 2)), _cell(F.lit("")))
    cells = known.where(F.length("text") > ORDER).select("accepted", "text", at).select("accepted", F.explode(runs).alias("cell"))
    counted = cells.groupBy("cell").agg(
        F.count_if("accepted").cast("double").alias("accepted"), F.count_if(~F.col("accepted")).cast("double").alias("rejected")
    )
    every = known.sparkSession.range(CELLS).select(F.col("id").cast("int").alias("cell"))
    filled = every.join(counted, "cell", "left").fillna(0.0)
    ordered = F.array_sort(F.collect_list(F.struct("cell", "accepted", "rejected")))
    return filled.agg(ordered.alias("cells")).select(F.struct(F.col("cells.accepted").alias("accepted"), F.col("cells.rejected").alias("rejected")).alias("counts"))


def _runs(text: Column) -> Column:
    """For each place from ``ORDER`` on, the cells of the runs of 0, 1, ... characters that end there."""

    def at_place(place: Column) -> Column:
        return F.array(*(_cell(F.substring(text, place - F.lit(k - 1), F.lit(k))) for k in range(ORDER + 2)))

    return F.when(F.length(text) > ORDER, F.transform(F.sequence(F.lit(ORDER), F.length(text)), at_place))


def _log_ratio(runs: Column, counts: Column) -> Column:
    """Difference of the log-likelihoods of a text per character."""

    def at_place(place: Column) -> Column:
        ending, before = F.get(runs, place), F.get(runs, place - 1)

        def likelihood(table: str) -> Column:
            chance: Column = F.lit(1 / 256)
            for k in range(ORDER + 1):
                seen = F.get(counts[table], F.get(ending, F.lit(k + 1)))
                context = F.get(counts[table], F.get(before, F.lit(k)))
                chance = (seen + chance * _SMOOTHING) / (F.greatest(seen, context) + _SMOOTHING)
            return chance

        return F.ln(likelihood("accepted") / likelihood("rejected"))

    total = F.aggregate(F.sequence(F.lit(1), F.size(runs) - 1), F.lit(0.0), lambda sum_, place: sum_ + at_place(place))
    return F.coalesce(total / (F.size(runs) - 1), F.lit(0.0))


def _threshold(scored: DataFrame) -> float:
    """The score from which on URLs are accepted with the fewest errors, each class weighing the same."""
    bins = scored.where("rule is not null").groupBy(F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), "score")), 2).alias("score"))
    rows = sorted(bins.agg(F.count_if("accepted"), F.count_if(~F.col("accepted"))).collect())
    good, bad = (max(1, sum(r[k] for r in rows)) for k in (1, 2))
    best, threshold, errors = 1.0, 0.0, 1.0  # all accepted: every rejected URL is an error
    for (score, accepted, rejected), following in zip(rows, [*rows[1:], None]):
        errors += accepted / good - rejected / bad
        if following and errors < best:
            best, threshold = errors, (score + following[0]) / 2
    return threshold


def judge_urls(pages: DataFrame, rules: Rules, url: str = "url") -> DataFrame:
    """A verdict, ``allow`` or ``block``, on every page's URL.

    ``rules`` map a host and the start of a path to a verdict; the longest that
    fits decides. Returns page_id, host, path, rule (null if none fits),
    verdict and score, by which URLs without a rule are judged. A URL that is
    null or has no ``://`` has an empty host and path and a score of 0.
    Without examples of both verdicts the scores carry no information, and
    the threshold is 0.
    """
    spark = pages.sparkSession
    found = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"))
    found = found.withColumn("rule", matching_rule(rules, F.col("host"), F.col("path")))
    allowed = [rule for rule, verdict in rules.items() if verdict == "allow"]
    found = found.withColumn("accepted", F.col("rule").isin(allowed))
    # blanks mark where the text begins and ends
    text = F.concat(F.lit(" " * ORDER), F.col("host"), F.col("path"), F.lit(" "))
    found = found.withColumn("text", F.when(F.col("host") != "", text).otherwise(""))
    path = run_dir(spark, "url-scores")
    counts = _counts(found.where("rule is not null"))
    measured = found.withColumns({"runs": _runs(F.col("text")), "counts": counts.scalar()})
    score = _log_ratio(F.col("runs"), F.col("counts")).alias("score")
    measured.select("page_id", "host", "path", "rule", "accepted", score).write.parquet(path)
    scored = spark.read.parquet(path)
    good = F.coalesce("accepted", F.col("score") >= _threshold(scored))
    return scored.select("page_id", "host", "path", "rule", F.when(good, "allow").otherwise("block").alias("verdict"), "score")
