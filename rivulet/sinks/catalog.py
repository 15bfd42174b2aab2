"""Named table catalogs backed by a warehouse folder or a metastore.

``CatalogSpec`` validates the settings before any stream starts and gives
the session confs that register the catalog: ``spark.sql.catalog.<name>``
with its implementation class, ``.type``, and ``.warehouse`` (type
``hadoop``) or ``.uri`` (type ``hive``). Any other type, a misspelling
included, is refused rather than read as a metastore.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

CATALOG_TYPES = ("hadoop", "hive")
ICEBERG_CATALOG_CLASS = "org.apache.iceberg.spark.SparkCatalog"


@dataclass(frozen=True)
class CatalogSpec:
    name: str
    type: str
    warehouse: str | None = None
    uri: str | None = None
    impl: str = ICEBERG_CATALOG_CLASS

    def validate(self) -> "CatalogSpec":
        if not self.name or not self.name.replace("_", "").isalnum():
            raise ValueError(f"catalog name {self.name!r} is not a plain identifier")
        if self.type not in CATALOG_TYPES:
            raise ValueError(
                f"catalog type {self.type!r} is not one of {', '.join(CATALOG_TYPES)}"
            )
        if self.type == "hadoop" and not self.warehouse:
            raise ValueError("a hadoop catalog needs a warehouse folder")
        if self.type == "hive" and not self.uri:
            raise ValueError("a hive catalog needs a metastore uri")
        return self

    def confs(self) -> dict[str, str]:
        self.validate()
        prefix = f"spark.sql.catalog.{self.name}"
        out = {prefix: self.impl, f"{prefix}.type": self.type}
        if self.type == "hadoop":
            out[f"{prefix}.warehouse"] = self.warehouse
        else:
            out[f"{prefix}.uri"] = self.uri
        return out

    def register(self, spark: SparkSession) -> None:
        """Set the catalog confs on the session (the builder may set them too)."""
        for key, value in self.confs().items():
            spark.conf.set(key, value)

    def unregister(self, spark: SparkSession) -> None:
        for key in self.confs():
            spark.conf.unset(key)

    def try_register(self, spark: SparkSession) -> bool:
        """Register the catalog and check that it loads.

        Returns False, with the confs removed, where the implementation of a
        ``hadoop`` catalog isn't installed. Any other failure is raised."""
        self.register(spark)
        try:
            spark.sql(f"SHOW NAMESPACES IN {self.name}").collect()
            return True
        except Exception as err:
            self.unregister(spark)
            if self.type == "hadoop" and "Cannot find catalog plugin class" in str(err):
                return False
            raise
