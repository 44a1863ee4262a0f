"""Reports as stored JSON documents, for readers that only fetch files.

``projects`` holds the project list as one document; ``by_project`` holds one document for each project and report, in
folders ``report=.../projeto=...``. A document is one JSON array with its lines in the order the reports serve them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.operators import reports

#: Fields of the lines of each report, in the order that sorts them.
LINES = {
    "projects": "projeto string, nom_estado string, id_subsistema string",
    "generation": "ano int, mes int, geracao_total_mw double",
    "restrictions": "cod_razaorestricao string, horas_restricao double, energia_mwh_perdida double",
}


def _fields(report: str) -> list[str]:
    return [field.split()[0] for field in LINES[report].split(", ")]


def _document(report: str):
    """All lines of a group as one JSON array, sorted by their fields; one line for each month or reason, so it stays small."""
    return F.to_json(F.sort_array(F.collect_list(F.struct(*_fields(report))))).alias("value")


def publish_reports(warehouse: dict[str, DataFrame], folder: str) -> None:
    """Write the project list and every project's generation and curtailment reports below ``folder``.

    Documents of an earlier run are replaced, and those of projects that are gone are removed.
    """
    dim_spe = warehouse["dim_spe"]
    reports.project_list(dim_spe, warehouse["dim_conjunto"]).agg(_document("projects")).write.mode("overwrite").text(f"{folder}/projects")
    generation = reports.monthly_generation_all_projects(warehouse["fato_geracao_spe"], dim_spe, warehouse["dim_tempo"])
    restrictions = reports.restriction_by_project(warehouse["facto_restricao_conjunto"], dim_spe)
    documents = [table.groupBy(F.lit(report).alias("report"), "projeto").agg(_document(report))
                 for report, table in (("generation", generation), ("restrictions", restrictions))]
    (documents[0].unionByName(documents[1]).write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("report", "projeto").text(f"{folder}/by_project"))


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the stored documents with its ``line_no``, from 1; fields that a report does not have are null."""
    projects = spark.read.text(f"{folder}/projects").select(F.lit("projects").alias("report"), F.lit(None).cast("string").alias("of"), "value")
    documents = spark.read.schema("value string, report string, projeto string").text(f"{folder}/by_project").select(
        "report", F.col("projeto").alias("of"), "value")
    found = None
    for report, schema in LINES.items():
        lines = (projects if report == "projects" else documents).where(F.col("report") == report).select(
            "report", "of", F.posexplode(F.from_json("value", f"array<struct<{schema.replace(' ', ':')}>>".replace(",:", ","))))
        lines = lines.select("report", "of", (F.col("pos") + 1).cast("long").alias("line_no"), "col.*")
        found = lines if found is None else found.unionByName(lines, allowMissingColumns=True)
    return found.select("report", F.coalesce("of", "projeto").alias("projeto"), "line_no", "nom_estado", "id_subsistema", "ano", "mes",
                        "geracao_total_mw", "cod_razaorestricao", "horas_restricao", "energia_mwh_perdida")
