"""URL filter: host and path rules, and character language models for the URLs no rule covers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gatehouse.llm.store import stored

#: Host and start of path, with the verdict for URLs of that host and its subdomains.
RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Characters of context, and how many occurrences a shorter context's estimate counts for.
ORDER, PRIOR = 5, 4.0
#: Marks that stand before and after a URL.
START, END = "\x02", "\x03"
#: One in so many labelled URLs is kept from the models to set the limit.
HELD_OUT = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: Column) -> Column:
    """Between the first ``://`` and the path, A to Z lowered; empty without ``://`` or for null."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(rules: tuple[tuple[str, str, str], ...] = RULES) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of rule and verdict; null if none does.

    The rules are a short list kept by hand, so they become one expression.
    """
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for name, start, verdict in sorted(rules, key=lambda r: (len(r[0] + r[1]), r)):
        fits = ((F.col("host") == name) | F.col("host").endswith("." + name)) & F.col("path").startswith(start)
        found = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def grams(urls: DataFrame) -> DataFrame:
    """Every character of every URL with the ``ORDER`` before it, as ``gram``."""
    padded = F.concat(F.lit(START * ORDER), "url", F.lit(END))
    return urls.withColumn("gram", F.explode(F.transform(
        F.sequence(F.lit(1), F.char_length("url") + 1), lambda i: F.substring(padded, i, F.lit(ORDER + 1)))))


def log_ratios(counts: DataFrame) -> DataFrame:
    """For each gram, log P(last character | the others) under the accepted less the rejected URLs.

    ``counts`` has the occurrences of every gram in accepted (``good``) and rejected
    (``bad``) URLs. A context's own frequencies are mixed with the estimate of the
    context one character shorter, which weighs ``PRIOR`` occurrences, down to a
    uniform guess over 256 characters. The counts are tables joined by gram, so the
    models can grow with the URLs; they are never broadcast, which would build them on the driver.
    """
    tables = [counts]
    for _ in range(ORDER):
        tables.append(tables[-1].groupBy(F.expr("substring(gram, 2)").alias("gram")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad")))
    shorter = None
    for table in reversed(tables):
        context = F.expr("left(gram, char_length(gram) - 1)").alias("context")
        totals = table.groupBy(context).agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
        rows = table.select("*", context).join(totals.hint("merge"), "context")
        if shorter is None:
            rows = rows.withColumns({"p": F.lit(1 / 256), "q": F.lit(1 / 256)})
        else:
            rows = rows.withColumn("tail", F.expr("substring(gram, 2)")).join(shorter.withColumnRenamed("gram", "tail").hint("merge"), "tail")
        shorter = rows.select("gram", ((F.col("good") + PRIOR * F.col("p")) / (F.col("all_good") + PRIOR)).alias("p"),
                              ((F.col("bad") + PRIOR * F.col("q")) / (F.col("all_bad") + PRIOR)).alias("q"))
    return shorter.select("gram", (F.log("p") - F.log("q")).alias("ratio"))


def limit(scores: DataFrame) -> float:
    """The score that best separates held-out accepted from rejected URLs, both kinds weighing the same.

    Scores are counted in steps of 0.01, so the running sums go over a few thousand rows.
    """
    steps = scores.groupBy(F.round("score", 2).alias("step")).agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))
    below, all_rows = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    lost = F.coalesce(F.sum("good").over(below), F.lit(0)) / F.greatest(F.sum("good").over(all_rows), F.lit(1))
    passed = 1 - F.coalesce(F.sum("bad").over(below), F.lit(0)) / F.greatest(F.sum("bad").over(all_rows), F.lit(1))
    best = (steps.select("step", F.round(lost + passed, 6).alias("wrong"), F.lag("step").over(Window.orderBy("step")).alias("previous"))
            .orderBy("wrong", F.abs("step")).first())
    if best is None:
        return 0.0
    return best["step"] if best["previous"] is None else (best["step"] + best["previous"]) / 2


def judged(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """``page_id``, ``url``, host, path, rule, verdict and score of every page.

    URLs that a rule covers get its verdict and teach the two language models, each
    distinct URL once. The others get the mean log-ratio per character as ``score`` and
    are allowed if it reaches a limit calibrated on labelled URLs the models did not see.
    A null URL, and every URL if the rules accept or reject none at all, is allowed.
    """
    parts = pages.select("page_id", "url").withColumns({"host": host(F.col("url")), "path": path(F.col("url"))})
    parts = parts.withColumn("match", matching_rule(rules))
    distinct = stored(parts.where("url is not null").groupBy("url").agg(F.first("match.verdict").alias("verdict")), "url-distinct")
    held = F.pmod(F.xxhash64("url"), F.lit(HELD_OUT)) == 0
    label = {k: F.coalesce(F.col("verdict") == v, F.lit(False)) for k, v in (("good", "allow"), ("bad", "block"))}
    rows = grams(distinct.select("url", *(v.cast("int").alias(k) for k, v in label.items()), held.alias("held")))
    counts = stored(rows.groupBy("gram").agg(*(F.sum(F.when(~F.col("held"), F.col(k)).otherwise(0)).alias(k) for k in label)), "url-grams")
    scores = stored(rows.join(log_ratios(counts).hint("merge"), "gram").groupBy("url")
                    .agg(F.avg("ratio").alias("score"), *(F.first(k).alias(k) for k in label), F.first("held").alias("held")), "url-scores")
    seen = counts.agg(F.sum("good"), F.sum("bad")).first()
    least = limit(scores.where("held and good + bad > 0")) if seen[0] and seen[1] else float("-inf")
    scored = parts.join(scores.select(F.col("url").alias("known"), "score"), F.col("url") == F.col("known"), "left")
    by_model = F.when(F.col("score") < least, "block").otherwise("allow")
    return scored.select("page_id", "url", "host", "path", F.col("match.rule").alias("rule"),
                         F.coalesce("match.verdict", by_model).alias("verdict"), "score")
