"""Layer tables: overwrite keeping the definition, additive schema evolution, views.

Tables live in catalog databases named after layers (`raw`, `staging`, `mart`,
`experiments`).  Each write goes to a new folder under the store's root; once it is
complete, the table's location is switched to it in one step.  A write that stops
halfway leaves the old rows in place, and the table definition, with every view
over it, survives.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

LAYERS = ("raw", "staging", "mart", "experiments")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    Uses `spark.checkpoint.dir` when the session names one; otherwise a folder
    under the SQL warehouse, which is then also registered as checkpoint dir.
    """
    conf = spark.sparkContext.getConf()
    base = spark.conf.get("spark.checkpoint.dir", None) or conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = f"{warehouse.rstrip('/')}/_matchlens_checkpoints"
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _columns(schema: StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


class LayerStore:
    """Writes layer tables under one root and registers them in the session catalog.

    The root stays the same from run to run.  Beside a table's versions lies a log of
    them, from which a session whose catalog doesn't know the table registers it.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/layers").rstrip("/")
        self._made: dict[str, list[str]] = {}

    def _folder(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/', 1)}"

    def exists(self, name: str) -> bool:
        """Whether the table is there; one that only its log knows is registered."""
        if self.spark.catalog.tableExists(name):
            return True
        try:
            latest = self.spark.read.parquet(f"{self._folder(name)}/log").orderBy(F.desc("written_at")).first()
        except AnalysisException:
            return False
        self._register(name, self.spark.read.parquet(latest.path).schema, latest.path)
        return True

    def _register(self, name: str, schema: StructType, path: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name.split('.', 1)[0]}`")
        self.spark.sql(f"CREATE TABLE {_quote(name)} ({_columns(schema)}) USING parquet LOCATION '{path}'")

    def _delete(self, path: str) -> None:
        """Delete a version that this store has written."""
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

    def overwrite(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the rows of layer table `layer.table`, creating it on first use.

        Columns are matched by name and must be the table's own; `evolve` adds new
        ones.  The rows may come from the table itself.  Of the versions that this
        store wrote, the current and the one before it stay.
        """
        exists = self.exists(name)
        if exists:
            columns = self.spark.table(name).columns
            if set(df.columns) != set(columns):
                raise ValueError(f"columns of {name} differ: {sorted(set(df.columns) ^ set(columns))}")
            df = df.select(*columns)
        path = f"{self._folder(name)}/{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(path)
        if exists:
            self.spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{path}'")
            self.spark.catalog.refreshTable(name)
        else:
            self._register(name, df.schema, path)
        self.spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("written_at")).coalesce(1).write.mode(
            "append").parquet(f"{self._folder(name)}/log")
        made = self._made.setdefault(name, [])
        made.append(path)
        while len(made) > 2:
            self._delete(made.pop(0))
        return self.spark.table(name)

    def evolve(self, df: DataFrame, name: str) -> DataFrame:
        """Add the columns `df` has and the table lacks, then overwrite its rows.

        Existing columns are never dropped or retyped; a column of `df` whose
        type differs from the table's is cast to the table's type, and columns that
        only the table has are filled with NULL.
        """
        if self.exists(name):
            target: StructType = self.spark.table(name).schema
            known = {f.name for f in target.fields}
            new = [f for f in df.schema.fields if f.name not in known]
            if new:
                self.spark.sql(f"ALTER TABLE {_quote(name)} ADD COLUMNS ({_columns(StructType(new))})")
                self.spark.catalog.refreshTable(name)
            typed = df.select(*[F.col(f.name).cast(target[f.name].dataType).alias(f.name) if f.name in known
                                else F.col(f.name) for f in df.schema.fields])
            missing = [f for f in self.spark.table(name).schema.fields if f.name not in df.columns]
            return self.overwrite(typed.withColumns({f.name: F.lit(None).cast(f.dataType) for f in missing}), name)
        return self.overwrite(df, name)


def publish_views(spark: SparkSession, views: dict[str, str]) -> list[str]:
    """Recreate catalog views {view name: SELECT over layer tables}; returns the names."""
    for name, query in views.items():
        layer = name.split(".", 1)[0] if "." in name else None
        if layer:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        spark.sql(f"CREATE OR REPLACE VIEW {_quote(name)} AS {query}")
    return list(views)
