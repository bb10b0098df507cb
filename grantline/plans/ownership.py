"""Which companies belong together, and which patents belonged to them when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantline.functions.dates import parse_date
from grantline.functions.text import fold_case
from grantline.operators.graph import connected_components
from grantline.operators.similarity import similar_sets
from grantline.plans.analytics import entity_patent_pairs
from grantline.plans.catalog import catalog
from grantline.plans.curate import assignee_pairs
from grantline.sources.sinks import Materializer


def bare_name(name: Column) -> Column:
    """The letters and digits of a name, case-folded."""
    return F.regexp_replace(fold_case(name), r"[^\p{L}\p{N}]+", "")


def trigrams(text: Column) -> Column:
    """The distinct runs of three characters of a text; a shorter text is its own single one."""
    runs = F.transform(F.sequence(F.lit(1), F.length(text) - 2), lambda i: F.substr(text, i, F.lit(3)))
    return F.when(F.length(text) > 2, F.array_distinct(runs)).otherwise(F.array(text))


def company_groups(spark: SparkSession, source, threshold: float = 0.8) -> DataFrame:
    """Company ids that carry nearly the same name, as groups, with the distinct patents of each group.

    Names match if they share ``threshold`` of their distinct trigrams, whatever
    their case, spacing and punctuation, and groups are closed under matching.
    Ids with equal names form one node of that graph, named by the smallest, so
    only different names are compared. A name without letters or digits matches none.
    """
    t = catalog(spark, source)
    store = Materializer(spark, "company-groups")
    names = store.write(t.companies.select("company_id", bare_name(F.col("name")).alias("bare")))
    firsts = store.write(names.where("bare != ''").groupBy("bare").agg(F.min("company_id").alias("id")))
    links = store.write(similar_sets(firsts.select("id", trigrams(F.col("bare")).alias("elements")), threshold, store))
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    merged = connected_components(links.select(F.col("a").alias("src"), F.col("b").alias("dst")), linked)
    groups = store.write(names.join(firsts, "bare", "left").join(merged, "id", "left").select(
        "company_id", F.coalesce("component", "id", "company_id").alias("group_id")))
    patents = entity_patent_pairs(t.patent_links, "company_id").join(groups, "company_id").groupBy("group_id").agg(
        F.count_distinct("patent_id").alias("group_patents"))
    return groups.join(patents, "group_id", "left").select("company_id", "group_id", F.coalesce("group_patents", F.lit(0)).alias("group_patents"))


def after_transfer(periods: Column, deed: Column) -> Column:
    """The ownership periods of a patent once an owner has passed it on.

    Periods have ``company_id, from_date, to_date``, the last NULL while it lasts. One of no days is dropped; a company
    that gets the patent back on the day it gave it away has owned it all along.
    """
    day, seller, buyer = deed["execution_date"], deed["from_assignee_id"], deed["to_assignee_id"]

    def until(p: Column, end: Column) -> Column:
        return F.struct(p["company_id"].alias("company_id"), p["from_date"].alias("from_date"), end.cast("date").alias("to_date"))

    def back(p: Column) -> Column:
        return (p["company_id"] == buyer) & (p["to_date"].isNull() | (p["to_date"] == day))

    ended = F.transform(periods, lambda p: until(p, F.when(p["to_date"].isNull() & (p["company_id"] == seller), day).otherwise(p["to_date"])))
    lasting = F.filter(ended, lambda p: p["to_date"].isNull() | (p["from_date"] < p["to_date"]))
    new = F.struct(buyer.alias("company_id"), day.alias("from_date"), F.lit(None).cast("date").alias("to_date"))
    return F.when(F.exists(lasting, back), F.transform(lasting, lambda p: until(p, F.when(~back(p), p["to_date"])))).otherwise(
        F.concat(lasting, F.array(new)))


def ownership_history(spark: SparkSession, source, quarantine: str | None = None) -> DataFrame:
    """Which company owned each patent from when until when, from its grant through recorded sales and mergers.

    Deeds apply in order of their date, then their place in the file. Those without effect are written, each with the
    reason, to the new folder ``quarantine`` (by default one in the shared checkpoint folder): an id is missing, both
    companies are the same, the date is invalid or before the grant, or the seller doesn't own the patent at that
    point. Deeds of patents without a grant date are ignored.

    The few valid deeds of one patent are a list, applied to its list of owners; a company that sells thousands
    of patents in one day brings no rows together.
    """
    t = catalog(spark, source)
    store = Materializer(spark, "ownership")
    dated = store.write(t.patents.where("grant_date is not null").select("patent_id", "grant_date"))
    deeds = t.raw("raw_transfer").where(fold_case(F.col("conveyance")).isin("assignment", "merger")).withColumn("day", parse_date(F.col("execution_date")))
    reason = (F.when(F.expr("patent_id is null or from_assignee_id is null or to_assignee_id is null"), "missing id")
              .when(F.expr("from_assignee_id = to_assignee_id"), "same company").when(F.col("day").isNull(), "invalid date")
              .when(F.expr("day < grant_date"), "before the grant"))
    deeds = store.write(deeds.join(dated, "patent_id", "left").where("patent_id is null or grant_date is not null").withColumn("reason", reason))

    deed = F.struct(F.col("day").alias("execution_date"), "line_no", "from_assignee_id", "to_assignee_id", "conveyance")
    valid = deeds.where("reason is null").groupBy("patent_id").agg(F.sort_array(F.collect_list(deed)).alias("deeds"))
    first = F.struct(F.col("assignee_id").alias("company_id"), F.col("grant_date").alias("from_date"), F.lit(None).cast("date").alias("to_date"))
    owners = assignee_pairs(t.raw("raw_assignee")).join(dated, "patent_id").groupBy("patent_id").agg(F.collect_list(first).alias("periods"))
    both = owners.join(valid, "patent_id", "full")
    kinds = f"struct<periods:{both.schema['periods'].dataType.simpleString()},rejected:{both.schema['deeds'].dataType.simpleString()}>"

    def apply(state: Column, deed: Column) -> Column:
        owns = F.exists(state["periods"], lambda p: p["to_date"].isNull() & (p["company_id"] == deed["from_assignee_id"]))
        return F.struct(F.when(owns, after_transfer(state["periods"], deed)).otherwise(state["periods"]).alias("periods"),
                        F.when(owns, state["rejected"]).otherwise(F.concat(state["rejected"], F.array(deed))).alias("rejected")).cast(kinds)

    start = F.struct(F.coalesce("periods", F.array()).alias("periods"), F.array().alias("rejected")).cast(kinds)
    followed = store.write(both.select("patent_id", F.aggregate(F.coalesce("deeds", F.array()), start, apply).alias("state")).select("patent_id", "state.*"))

    columns = ["line_no", "patent_id", "from_assignee_id", "to_assignee_id", "conveyance", "execution_date", "reason"]
    no_owner = followed.select("patent_id", F.explode("rejected").alias("deed")).select("patent_id", "deed.*", F.lit("seller is no owner").alias("reason"))
    without_effect = deeds.where("reason is not null").select(*columns).unionByName(
        no_owner.withColumn("execution_date", F.col("execution_date").cast("string")).select(*columns))
    without_effect.write.parquet(quarantine or f"{store.root}/quarantine")
    return followed.select("patent_id", F.explode("periods").alias("period")).select("patent_id", "period.*")
