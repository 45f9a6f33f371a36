"""Help with open tickets: articles that may solve them, and how likely they are to breach."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ticketlake.functions import day_of
from ticketlake.operators.keywords import KeywordDictionary, classify_category, extract_keywords, keyword_bits
from ticketlake.operators.lookup import lookup
from ticketlake.plans import storage
from ticketlake.plans.tables import CleanTables

# ---------------------------------------------------------------- articles

#: About how many articles are compared with a set of keywords at a time.
ARTICLES_IN_LIST = 256


def ticket_article_suggestions(tickets: DataFrame, articles: DataFrame, kb_keywords: DataFrame, k: int = 3) -> DataFrame:
    """The k articles that share most keywords with each ticket; of these the most specific ones first.

    Tickets with the same keywords get the same articles, and of articles with the same known
    keywords only the k best can be among them. So distinct sets of keywords, held as bits, meet
    lists of articles, and only the k best of each list are kept.
    """
    spark = tickets.sparkSession
    wanted = storage.stored(tickets.where(F.size("keywords") > 0).select("ticket_id", F.array_join("keywords", "\n").alias("wants")), "article_suggestions")
    sets = wanted.select("wants").distinct().withColumn("keywords", F.split("wants", "\n"))
    known = sorted(r["word"] for r in sets.select(F.explode("keywords").alias("word")).distinct().collect())  # as many as the dictionary has

    words = kb_keywords.where("keyword IS NOT NULL").groupBy("kb_id").agg(F.collect_set("keyword").alias("words"))
    indexed = articles.select("kb_id", "title").join(words, "kb_id").select("kb_id", "title", F.size("words").alias("n_words"), F.array(*keyword_bits(known, F.col("words"))).alias("bits"))
    best = F.row_number().over(Window.partitionBy("bits").orderBy("n_words", "kb_id"))
    indexed = storage.stored(indexed.where(F.exists("bits", lambda b: b != 0)).withColumn("place", best).where(F.col("place") <= k), "article_suggestions")
    of_list = F.pmod(F.xxhash64("kb_id"), F.lit(1 + indexed.count() // ARTICLES_IN_LIST))
    lists = indexed.groupBy(of_list.alias("list")).agg(F.collect_list(F.struct("bits", "n_words", "kb_id", "title")).alias("articles"))

    def scored(article: Column) -> Column:
        common = F.zip_with(article["bits"], F.col("wanted_bits"), lambda a, b: F.bit_count(a.bitwiseAND(b)))
        return F.struct(F.aggregate(common, F.lit(0), lambda total, n: total - n).alias("less"), article["n_words"].alias("n_words"), article["kb_id"].alias("kb_id"), article["title"].alias("title"))

    first_k = lambda found: F.slice(F.sort_array(found), 1, k)
    met = (
        sets.select("wants", F.array(*keyword_bits(known, F.col("keywords"))).alias("wanted_bits"))
        .repartition(spark.sparkContext.defaultParallelism)
        .crossJoin(F.broadcast(lists))
        .select("wants", first_k(F.filter(F.transform("articles", scored), lambda a: a["less"] < 0)).alias("found"))
    )
    chosen = met.groupBy("wants").agg(first_k(F.flatten(F.collect_list("found"))).alias("found"))
    return lookup(wanted, "wants", chosen, "wants", ["ticket_id"], take=["found"]).select("ticket_id", F.posexplode("found").alias("place", "article")).select(
        "ticket_id", (F.col("place") + 1).alias("rank"), "article.kb_id", "article.title", (-F.col("article.less")).cast("long").alias("shared_keywords")
    )


# ---------------------------------------------------------------- breaches

#: Days of the latest closed tickets that are kept out of learning and show how good the estimates are.
CHECK_DAYS = 28
#: What was known when a ticket was opened, the most telling facts first.
FACTS = ("priority", "topic", "device", "night")


def opening_facts(t: CleanTables) -> DataFrame:
    """Per ticket what its opening told: priority, topic of the description, kind of device, office hours."""
    device_types = t.assets.select("asset_tag", "asset_type")
    found = lookup(t.kept_lines, "raw_asset_tag", device_types, "asset_tag", ["ticket_id"], take=["asset_type"], hot_values=t.hot_references[1])
    return found.select(
        "ticket_id", "status", "is_closed", "sla_breached", "opened_at", "priority",
        topic_of(t.dictionary, F.col("short_description")).alias("topic"),
        F.coalesce("asset_type", F.lit("")).alias("device"),
        (~F.hour("opened_at").between(7, 18)).alias("night"),
    )


def topic_of(dictionary: KeywordDictionary, description: Column) -> Column:
    """The category of a description alone, without the notes that are written later."""
    return classify_category(dictionary, F.lit(""), extract_keywords(dictionary, description))


def _tickets_worth_of_parent(groups: DataFrame) -> float:
    """How many tickets of its own a group needs to count as much as its parent.

    Compares how far the groups' shares lie from their parents' with what chance alone would do.
    If that is no further, the last fact tells nothing and the answer is infinite.
    """
    by_chance = F.col("parent") * (1 - F.col("parent"))
    off = (F.col("breaches") / F.col("n") - F.col("parent")) ** 2
    n, distance, chance, spread = groups.agg(
        F.sum("n"), F.sum(F.col("n") * off), F.sum(by_chance), F.sum(F.col("n") * by_chance)
    ).first()
    return spread / (distance - chance) if n and distance > chance else math.inf


def breach_shares(closed: DataFrame, facts: tuple[str, ...] = FACTS) -> tuple[Column, list[DataFrame]]:
    """The share of breaches among closed tickets, and that of each group with equal first 1, 2, ... facts.

    A group's own share is drawn towards that of the group without its last fact: the more, the
    fewer tickets it has and the less that fact tells on the whole. So estimates stay close to
    observed shares, as probabilities must. Without any ticket to learn from, the share is one half.
    """
    groups = storage.stored(
        closed.groupBy(*facts).agg(F.count(F.lit(1)).alias("n"), F.sum("sla_breached").alias("breaches")), "breaches_by_facts"
    )
    overall = groups.select((F.coalesce(F.sum("breaches"), F.lit(0)) + 1) / (F.coalesce(F.sum("n"), F.lit(0)) + 2)).scalar()
    levels: list[DataFrame] = []
    for depth in range(1, len(facts) + 1):
        own = groups.groupBy(*facts[:depth]).agg(F.sum("n").alias("n"), F.sum("breaches").alias("breaches"))
        if levels:
            own = own.join(levels[-1].withColumnRenamed("share", "parent"), list(facts[: depth - 1]))
        else:
            own = own.withColumn("parent", overall)
        worth = _tickets_worth_of_parent(own)
        share = F.col("parent") if math.isinf(worth) else (F.col("breaches") + worth * F.col("parent")) / (F.col("n") + worth)
        levels.append(own.select(*facts[:depth], share.alias("share")))
    return overall, levels


def sla_breach_risk(t: CleanTables, facts: tuple[str, ...] = FACTS) -> DataFrame:
    """Probability that each open ticket will have breached its target when it is closed.

    Learned from closed tickets. Those opened in the last CHECK_DAYS days of them are left out and
    are estimated as well (ticket_set 'check'), which shows how good the estimates are.
    """
    tickets = storage.stored(opening_facts(t), "opening_facts")
    latest = tickets.where("is_closed").select(F.max(day_of("opened_at"))).scalar()
    is_check = F.col("is_closed") & (F.datediff(latest, day_of("opened_at")) < CHECK_DAYS)
    is_open = F.col("status") == F.lit(t.policy.open_status)
    tickets = tickets.withColumn("ticket_set", F.when(is_open, "open").when(is_check, "check"))
    overall, levels = breach_shares(tickets.where("is_closed AND ticket_set IS NULL"), facts)
    estimated = tickets.where("ticket_set IS NOT NULL")
    for depth, level in enumerate(levels, 1):  # a few rows per level: combinations of facts, not tickets
        estimated = estimated.join(level.withColumnRenamed("share", f"share_{depth}"), list(facts[:depth]), "left")
    deepest = F.coalesce(*[f"share_{depth}" for depth in range(len(facts), 0, -1)], overall)
    return estimated.select("ticket_id", "ticket_set", deepest.alias("risk"))
