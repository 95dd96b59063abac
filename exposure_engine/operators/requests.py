"""Turn the names in analysis requests into the platform's ids before anything is submitted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREATY_COLUMNS = tuple(f"treaty_{i}" for i in range(1, 6))


def known_entities(catalogue: DataFrame, kind: str, *more: str) -> DataFrame:
    """(name, ..., entity): the catalogue's entity of that kind with the lowest id for each name and ``more`` columns."""
    return catalogue.where(F.col("entity_type") == kind).groupBy("name", *more).agg(F.min(F.struct("entity_id", "peril", "region")).alias("entity"))


def treaty_rows(config: DataFrame) -> DataFrame:
    """(cycle_id, treaties): the rows on which each treaty of a workbook stands, by name."""
    rows = config.where("sheet = 'treaty' AND treaty_name IS NOT NULL").groupBy("cycle_id", "treaty_name").agg(F.sort_array(F.collect_list("row_num")).alias("rows"))
    return rows.groupBy("cycle_id").agg(F.map_from_entries(F.collect_list(F.struct("treaty_name", "rows"))).alias("treaties"))


def resolve_requests(config: DataFrame, catalogue: DataFrame) -> DataFrame:
    """(cycle_id, row_num, accepted, unresolved, model_profile_id, output_profile_id, rate_scheme_id, treaty_rows) for each requested analysis.

    Names match exactly; of several entities the one with the lowest id counts. A rate scheme must be meant for the peril and region of
    the model profile, where the profile has them. Treaties are rows of the workbook's treaty sheet and must be unique.
    A request is accepted as a whole or not at all: if ``unresolved`` lists any column, all ids are NULL.
    """
    wanted = config.where("sheet = 'analysis'").select("cycle_id", "row_num", "model_profile", "output_profile", "rate_scheme", *TREATY_COLUMNS)
    models = known_entities(catalogue, "model_profile").select(F.col("name").alias("model_profile"), F.col("entity").alias("model"))
    outputs = known_entities(catalogue, "output_profile").select(F.col("name").alias("output_profile"), F.col("entity").alias("output"))
    schemes = known_entities(catalogue, "rate_scheme", "peril", "region").groupBy(F.col("name").alias("rate_scheme")).agg(F.collect_list("entity").alias("schemes"))
    found = wanted.join(models, "model_profile", "left").join(outputs, "output_profile", "left").join(schemes, "rate_scheme", "left").join(treaty_rows(config), "cycle_id", "left")
    fits = lambda scheme, field: F.coalesce(F.col(f"model.{field}") == scheme[field], F.col(f"model.{field}").isNull())
    scheme = F.array_min(F.filter("schemes", lambda s: F.col("model").isNotNull() & fits(s, "peril") & fits(s, "region")))["entity_id"]

    # Where each distinct treaty name first stands, with the rows it has in the treaty sheet.
    named = F.array(*(F.struct(F.lit(c).alias("column"), F.col(c).alias("name")) for c in TREATY_COLUMNS))
    given = F.filter(named, lambda t: F.coalesce(t["name"] != "", F.lit(False)))
    first = F.filter(given, lambda t: F.element_at(F.filter(given, lambda other: other["name"] == t["name"]), 1)["column"] == t["column"])
    treaties = F.transform(first, lambda t: F.struct(t["column"].alias("column"), F.try_element_at("treaties", t["name"]).alias("rows")))
    single = lambda rows: F.coalesce(F.size(rows) == 1, F.lit(False))
    missing = lambda name, id_: F.when(id_.isNull(), F.lit(name))
    ids: dict[str, Column] = {"model_profile": F.col("model.entity_id"), "output_profile": F.col("output.entity_id"), "rate_scheme": F.col("scheme_id")}
    lacking = F.array_compact(F.array(*(missing(name, id_) for name, id_ in ids.items())))
    unresolved = F.concat(lacking, F.transform(F.filter("named", lambda t: ~single(t["rows"])), lambda t: t["column"]))
    judged = found.withColumns({"scheme_id": scheme, "named": treaties}).withColumn("unresolved", F.array_join(unresolved, ",")).withColumn("accepted", F.col("unresolved") == "")
    only = lambda value: F.when(F.col("accepted"), value)
    return judged.select(
        "cycle_id", "row_num", "accepted", F.nullif("unresolved", F.lit("")).alias("unresolved"), *(only(id_).alias(f"{name}_id") for name, id_ in ids.items()),
        only(F.transform("named", lambda t: t["rows"][0])).alias("treaty_rows"))
