"""Accept or reject web pages by their URL: by site rules first, by a character model for all others.

A rule names a site and the start of a path; it covers the site's subdomains, and the
longest fitting rule decides.  URLs that a rule covers also teach the model: two
variable-order Markov models, one of accepted and one of rejected URLs, predict each
character from up to ``ORDER`` characters before it.  Each context is smoothed by the next
shorter one.  A URL is rejected when its mean log-probability ratio per character falls
below a limit, which is fitted on half of the URLs that a rule covers; the models learn from the
other half.

The fitted model is one array of ``SLOTS`` numbers, whatever the number of URLs, so scoring is
a plain column expression.  Rows are neither moved nor grouped.

Defined results: a null URL or one without ``://`` has an empty host and path, fits no rule and is
judged by its characters; a URL without characters scores 0. Repeated rows are judged alike.
Without covered URLs of both verdicts (an empty table, for instance) every other URL is allowed.
Very long URLs are scored whole. Other columns are kept within ``row``, whatever their names.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.llm.tables import stored
from cuadre.llm.text import whole

ALLOW, BLOCK = "allow", "block"

# Characters before the predicted one that the longest context holds.
ORDER = 4

# Size of the fitted model. Contexts that share a slot share their weight, by how often each occurs.
SLOTS = 2**16

# Weight of the next shorter context, in observed characters, and the number of different characters assumed.
SMOOTHING, ALPHABET = 4.0, 100

# Width of the steps in which the limit is searched, within -RANGE to RANGE.
STEP, RANGE = 0.01, 5.0


@dataclass(frozen=True)
class Rule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith("." + self.host)) & path.startswith(self.path)


def lower_ascii(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, lower-cased; empty without ``://``."""
    return lower_ascii(F.regexp_extract(whole(url), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    """The part after the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(whole(url), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(url: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as (name, verdict); null if none does."""
    host, path = host_of(url), path_of(url)
    ordered = sorted(rules, key=lambda r: (-len(r.name), r.name))
    found = [F.when(r.fits(host, path), F.struct(F.lit(r.name).alias("name"), F.lit(r.verdict).alias("verdict"))) for r in ordered]
    return F.coalesce(*found)


def contexts(url: Column) -> Column:
    """For each character of the URL, the runs of 1 to ``ORDER`` + 1 characters that end with it."""

    def runs(chars: Column) -> Column:
        ending = F.transform(chars, lambda c, i: F.transform(
            F.sequence(F.lit(0), F.least(i, F.lit(ORDER))), lambda k: F.array_join(F.slice(chars, i - k + 1, k + 1), "")))
        return F.flatten(ending)

    # As an element of an array the characters are split once, not once for every run.
    chars = F.when(F.length(whole(url)) > 0, F.split(lower_ascii(whole(url)), "")).otherwise(F.array().cast("array<string>"))
    return F.flatten(F.transform(F.array(chars), runs))


def slot(run: Column) -> Column:
    return F.pmod(F.xxhash64(run), F.lit(SLOTS)).cast("int")


def _log_ratios(runs: DataFrame) -> DataFrame:
    """``runs`` (run, allowed, blocked) with ``gain``: what the run's longest context adds to the log-probability ratio."""
    before = runs.groupBy(F.expr("left(run, length(run) - 1)").alias("context"), F.length("run").alias("width")).agg(
        F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"))
    joined = runs.withColumn("width", F.length("run")).withColumn("context", F.expr("left(run, length(run) - 1)")).join(before, ["context", "width"])
    known = None
    for width in range(1, ORDER + 2):
        level = joined.where(F.col("width") == width).withColumn("shorter", F.expr("substring(run, 2)"))
        if known is None:
            level = level.withColumns({"shorter_allowed": F.lit(1 / ALPHABET), "shorter_blocked": F.lit(1 / ALPHABET)})
        else:
            level = level.join(previous, "shorter")
        for c in ("allowed", "blocked"):
            level = level.withColumn(f"p_{c}", (F.col(c) + SMOOTHING * F.col(f"shorter_{c}")) / (F.col(f"all_{c}") + SMOOTHING))
        gain = F.log(F.col("p_allowed") / F.col("p_blocked")) - F.log(F.col("shorter_allowed") / F.col("shorter_blocked"))
        level = stored(level.select("run", "p_allowed", "p_blocked", gain.alias("gain"), (F.col("allowed") + F.col("blocked")).alias("n")), "url-contexts")
        previous = level.select(F.col("run").alias("shorter"), F.col("p_allowed").alias("shorter_allowed"), F.col("p_blocked").alias("shorter_blocked"))
        known = level if known is None else known.unionAll(level)
    return known


@dataclass(frozen=True)
class UrlModel:
    """Weight of each slot of character runs, and the score below which a URL is rejected."""

    weights: list[float]
    limit: float

    def score(self, url: Column) -> Column:
        """Mean log-probability ratio per character; above 0 where accepted URLs are likelier to read so."""
        # One folded constant: a literal of 65,536 separate numbers would burden every plan.
        table = F.split(F.lit(",".join(f"{w:.5g}" for w in self.weights)), ",").cast("array<double>")
        total = F.aggregate(contexts(url), F.lit(0.0), lambda t, run: t + F.get(table, slot(run)))
        return total / F.greatest(F.length(whole(url)), F.lit(1))

    def verdict(self, url: Column) -> Column:
        return F.when(self.score(url) < self.limit, F.lit(BLOCK)).otherwise(F.lit(ALLOW))


def train(urls: DataFrame) -> UrlModel:
    """Fit the model to ``url`` and ``verdict`` of labelled URLs; half of them, by a checksum, only set the limit."""
    labelled = urls.where(F.col("url").isNotNull() & F.col("verdict").isin(ALLOW, BLOCK)).select("url", (F.col("verdict") == ALLOW).alias("good"))
    learning = F.crc32(F.col("url").cast("binary")) % 2 == 0
    runs = labelled.where(learning).select("good", F.explode(contexts(F.col("url"))).alias("run")).groupBy("run").agg(
        F.count_if("good").alias("allowed"), F.count_if(~F.col("good")).alias("blocked"))
    slots = _log_ratios(stored(runs, "url-runs")).groupBy(slot(F.col("run")).alias("slot")).agg((F.sum(F.col("gain") * F.col("n")) / F.sum("n")).alias("w"))
    weights = [0.0] * SLOTS
    for r in slots.collect():  # at most SLOTS rows
        weights[r["slot"]] = r["w"]
    model = UrlModel(weights, 0.0)
    step = F.round(F.least(F.greatest(model.score(F.col("url")), F.lit(-RANGE)), F.lit(RANGE)) / STEP).cast("int")
    counts = labelled.where(~learning).groupBy(step.alias("step")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")).collect()
    return UrlModel(weights, best_limit([(r["step"], r["good"], r["bad"]) for r in counts]))


def best_limit(steps: list[tuple[int, int, int]]) -> float:
    """The limit with the best mean share of accepted URLs above it and rejected ones below; among equals the one nearest to 0.

    ``steps`` holds (step, accepted, rejected). Without URLs of both kinds nothing is rejected.
    """
    good, bad = sum(s[1] for s in steps), sum(s[2] for s in steps)
    if not good or not bad:
        return -float("inf")
    end = round(RANGE / STEP) + 1
    found, below_good, below_bad, previous = [], 0, 0, -end
    for step, g, b in sorted(steps) + [(end, 0, 0)]:
        limit = min(max(0.0, previous + 0.5), step - 0.5)  # any limit between two observed steps parts them alike
        found.append((below_good / good - below_bad / bad, abs(limit), limit))
        below_good, below_bad, previous = below_good + g, below_bad + b, step
    return min(found)[2] * STEP


def judge(pages: DataFrame, rules: list[Rule], model: UrlModel | None = None) -> DataFrame:
    """Each whole ``row`` of ``pages`` with the ``host`` and ``path`` of its ``url``, the ``rule`` that fits and the ``verdict``."""
    url = F.col("url")
    rule = fitting_rule(url, rules)
    model = model or train(pages.select("url", rule["verdict"].alias("verdict")))
    return pages.select(
        F.struct(*pages.columns).alias("row"), host_of(url).alias("host"), path_of(url).alias("path"),
        rule["name"].alias("rule"), F.coalesce(rule["verdict"], model.verdict(url)).alias("verdict"))
