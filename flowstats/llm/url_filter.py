"""Judge URLs by listed rules, and all others by boosted trees on how they are written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled URLs that the trees are trained on, on average at most.
SAMPLE_URLS = 100_000
TREES, DEPTH = 20, 4
#: Labelled URLs that a suffix's share of blocked ones is smoothed with.
PRIOR = 10.0

FEATURES = ("url_length", "host_length", "path_length", "depth", "host_parts", "hyphens", "digit_ratio", "entropy",
            "parameters", "suffix_blocked", "domain_blocked")

ALLOW, BLOCK = "allow", "block"


def _after_scheme(url: Column) -> Column:
    return F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; without ``://`` empty."""
    host = F.regexp_extract(_after_scheme(url), r"\A([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to ``?``, ``#`` or the end; without ``://`` empty."""
    return F.coalesce(F.regexp_extract(_after_scheme(url), r"\A[^/?#]*([^?#]*)", 1), F.lit(""))


def with_rules(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``rule_verdict`` to rows with a ``url``.

    A rule is a host and a path, like ``example.org/news/``.  It fits that host
    and its subdomains if the URL's path starts with the rule's; the longest
    that fits wins.  Where none fits, both columns are null.
    """
    parts = urls.withColumns({"host": host_of(F.col("url")), "path": path_of(F.col("url"))})
    rule, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for text in sorted(rules, key=len):
        host, slash, path = text.partition("/")
        fits = F.concat(F.lit("."), "host").endswith(f".{host}") & F.col("path").startswith(slash + path)
        rule, verdict = F.when(fits, text).otherwise(rule), F.when(fits, rules[text]).otherwise(verdict)
    return parts.withColumns({"rule": rule, "rule_verdict": verdict})


def _suffixes(host: Column) -> tuple[Column, Column]:
    return F.substring_index(host, ".", -1), F.substring_index(host, ".", -2)


def _lexical(urls: DataFrame) -> DataFrame:
    """Add the features that need nothing but the URL; a null URL counts as empty."""
    url = F.coalesce(F.col("url"), F.lit(""))
    letters = F.filter(F.split(url, ""), lambda c: c != "")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    share = lambda c: F.size(F.filter(letters, lambda d: d == c)) / size
    entropy = F.aggregate(F.array_distinct(letters), F.lit(0.0), lambda total, c: total - share(c) * F.log2(share(c)))
    count = lambda text, pattern: F.regexp_count(text, F.lit(pattern)).cast("double")
    suffix, domain = _suffixes(F.col("host"))
    return urls.withColumns({
        "url_length": F.length(url).cast("double"), "host_length": F.length("host").cast("double"),
        "path_length": F.length("path").cast("double"), "depth": count(F.col("path"), "/[^/]"),
        "host_parts": count(F.col("host"), r"[^.]+"), "hyphens": count(F.col("host"), "-"),
        "digit_ratio": count(url, "[0-9]") / size, "entropy": entropy,
        "parameters": count(F.regexp_extract(url, r"\?([^#]*)", 1), r"[^&]+"),
        "suffix": suffix, "domain": domain})


@dataclass
class UrlModel:
    trees: Model | None  # None if all labelled URLs agree
    suffixes: DataFrame
    domains: DataFrame
    blocked: float  # share of the labelled URLs


def _with_statistics(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add the shares of blocked URLs with the same suffix and domain, among those that the statistics know."""
    for key, table in (("suffix", model.suffixes), ("domain", model.domains)):
        seen, bad = F.coalesce("__seen", F.lit(0)), F.coalesce("__bad", F.lit(0.0))
        urls = (urls.join(table, key, "left")
                .withColumn(f"{key}_blocked", (bad + PRIOR * model.blocked) / (seen + PRIOR)).drop("__seen", "__bad"))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(urls)


def fit(labelled: DataFrame) -> UrlModel:
    """Train on rows with ``url``, ``host``, ``path`` and ``label`` (1.0: block); null labels are left out.

    A hash of the URL deals them into two halves.  One half gives the suffix
    statistics, and the trees learn from about SAMPLE_URLS of the other.  What the
    statistics say of a URL then never holds its own label, neither here nor
    when unlabelled URLs are judged.
    """
    known = _lexical(labelled.where("label is not null"))
    rows, bad = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    counted = F.pmod(F.xxhash64("url", F.lit("half")), F.lit(2)) == 0
    tables = [known.where(counted).groupBy(key).agg(F.count("*").alias("__seen"), F.sum("label").alias("__bad")) for key in ("suffix", "domain")]
    model = UrlModel(None, *tables, bad / rows if rows else 0.0)
    if 0 < bad < rows:
        chosen = F.pmod(F.xxhash64("url", F.lit("sample")), F.lit(1_000_000)) < 1_000_000 * min(1.0, 2 * SAMPLE_URLS / rows)
        sample = _with_statistics(known.where(chosen & ~counted), model).select("features", "label")
        if sample.select("label").distinct().count() > 1:
            model.trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=32, stepSize=0.3, seed=0).fit(sample)
    return model


def block_scores(urls: DataFrame, model: UrlModel) -> DataFrame:
    """Add ``block_score``, from 0 to 1, to rows with ``url``, ``host`` and ``path``; without trees it is the share of blocked labels."""
    if not model.trees:
        return urls.withColumn("block_score", F.lit(model.blocked))
    scored = model.trees.transform(_with_statistics(_lexical(urls), model))
    return scored.select(*urls.columns, vector_to_array("probability")[1].alias("block_score"))


#: The columns that :func:`judge` adds.
JUDGED = ("host", "path", "rule", "verdict", "block_score")


def judge(urls: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` to rows with a ``url``.

    The rules decide where one fits.  The URLs that they decide are the
    labelled ones: trees trained on these judge the others, by a score of 0.5
    or more for a block.  If all labelled URLs agree, the others follow them;
    without any, they are allowed.  Null and malformed URLs count as empty.
    Other columns stay as they are, but for those with the names of the new ones, which are replaced.
    """
    kept = [c for c in urls.columns if c not in JUDGED]
    ruled = with_rules(urls.select("url", F.struct(*kept).alias("__row")), rules)
    label = F.when(F.col("rule_verdict") == BLOCK, 1.0).when(F.col("rule_verdict") == ALLOW, 0.0)
    scored = block_scores(ruled, fit(ruled.select("url", "host", "path", label.alias("label"))))
    verdict = F.coalesce("rule_verdict", F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW))
    return scored.withColumn("verdict", verdict).select("__row.*", *JUDGED)
