"""Jobs that store or load the extract: the cached copy, the CSV export and the database load."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from homelens.plans import housing
from homelens.session import scratch_path
from homelens.sources import files, jdbc

# The extract as one SQL statement for the source database: each parcel's latest estimate-error
# records (ties kept), joined to its located property records and the seven code lookups.
EXTRACT_SQL = """
SELECT p.*, pr.id AS prediction_id, pr.logerror, pr.transactiondate,
       ac.airconditioningdesc, ast.architecturalstyledesc, bc.buildingclassdesc,
       hs.heatingorsystemdesc, lu.propertylandusedesc, st.storydesc, tc.typeconstructiondesc
FROM properties_2017 p
JOIN predictions_2017 pr ON pr.parcelid = p.parcelid
JOIN (SELECT parcelid, MAX(transactiondate) AS latest FROM predictions_2017
      WHERE parcelid IS NOT NULL AND transactiondate IS NOT NULL GROUP BY parcelid) l
  ON l.parcelid = pr.parcelid AND l.latest = pr.transactiondate
LEFT JOIN airconditioningtype ac ON ac.airconditioningtypeid = p.airconditioningtypeid
LEFT JOIN architecturalstyletype ast ON ast.architecturalstyletypeid = p.architecturalstyletypeid
LEFT JOIN buildingclasstype bc ON bc.buildingclasstypeid = p.buildingclasstypeid
LEFT JOIN heatingorsystemtype hs ON hs.heatingorsystemtypeid = p.heatingorsystemtypeid
LEFT JOIN propertylandusetype lu ON lu.propertylandusetypeid = p.propertylandusetypeid
LEFT JOIN storytype st ON st.storytypeid = p.storytypeid
LEFT JOIN typeconstructiontype tc ON tc.typeconstructiontypeid = p.typeconstructiontypeid
WHERE p.latitude IS NOT NULL AND p.longitude IS NOT NULL
"""


def _cache_path(spark: SparkSession, root: str, kind: str) -> str:
    digest = hashlib.sha1(root.encode()).hexdigest()[:12]
    return scratch_path(spark, f"{kind}_{digest}")


def cached_extract(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The extract from its stored copy when a complete one exists, else computed, stored and read back.

    ``path`` names the stored copy (default: a folder under the session's checkpoint folder,
    one per source folder). The copy is never refreshed once complete.
    """
    target = path or _cache_path(spark, root, "extract_cache")
    return files.cached_table(spark, target, lambda: housing.property_extract(spark, root))


def extract_csv_export(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Write the extract as header-first CSV files and read it back with the extract's declared types."""
    extract = housing.property_extract(spark, root)
    target = folder or scratch_path(spark, f"extract_csv_{uuid.uuid4().hex}")
    files.write_csv(extract, target)
    return files.read_csv(spark, target, extract.schema)


def jdbc_extract(spark: SparkSession, url: str, properties: dict | None = None,
                 num_partitions: int = 8) -> DataFrame:
    """Run the extract SQL in the source database and read the result in parallel id ranges."""
    return jdbc.jdbc_query_scan(spark, url, EXTRACT_SQL, partition_column="id",
                                num_partitions=num_partitions, properties=properties)


def jdbc_keyed_table(spark: SparkSession, url: str, table: str, key: str,
                     properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """Load a whole keyed table (e.g. the shopper table keyed by customer id) from the database."""
    return jdbc.keyed_table_scan(spark, url, table, key, num_partitions=num_partitions, properties=properties)
