"""Standardization settings: the brand allowlist and the parsing mode."""

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from speclake.functions.corrected import corrected_attributes
from speclake.functions.specs import brand_of, standard_attributes
from speclake.schemas import device_schema
from speclake.session import collect_bounded
from speclake.sources.tables import read_table

# Default brand allowlist and code prefixes. Prefixes are embedded in stored codes, so never reassign one.
DEFAULT_PREFIXES = {
    "SAMSUNG": "001",
    "APPLE": "002",
    "XIAOMI": "003",
    "VIVO": "004",
    "REALME": "005",
    "MOTOROLA": "006",
    "ONEPLUS": "007",
    "OPPO": "008",
    "POCO": "009",
    "TECNO": "010",
    "INFINIX": "011",
    "IQOO": "012",
    "HONOR": "013",
    "NOKIA": "014",
    "ITEL": "015",
    "LAVA": "016",
    "NUBIA": "017",
    "GOOGLE": "018",
    "ASUS": "019",
    "SONY": "020",
    "NOTHING": "021",
    "JIO": "022",
    "MEIZU": "023",
    "IKALL": "024",
    "HUAWEI": "025",
    "SNEXIAN": "026",
    "BLACKVIEW": "027",
    "DUOQIN": "028",
    "REDMI": "029",
    "ULEFONE": "030",
    "GIONEE": "031",
    "HTC": "032",
    "CELLECOR": "033",
    "BLACKZONE": "034",
    "DOCOSS": "035",
    "DOOGEE": "036",
    "FAIRPHONE": "037",
}

# Prefixes have three digits, so the allowlist is always small enough to inline as a literal in the query plan.
MAX_BRANDS = 1000


@dataclass(frozen=True)
class Rules:
    """`prefixes` maps each allowed, uppercase brand to its code prefix. `corrected` selects the parsing mode."""

    prefixes: Mapping[str, str] = field(default_factory=DEFAULT_PREFIXES.copy)
    corrected: bool = False

    @classmethod
    def from_brands(cls, brands: DataFrame, corrected: bool = False) -> "Rules":
        """Build rules from a DataFrame with `mobile_brand` and `mobile_prefix` columns."""
        rows = collect_bounded(
            brands.select("mobile_brand", "mobile_prefix"), MAX_BRANDS, "brands"
        )
        return cls(dict(sorted(rows)), corrected)

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str) -> "Rules":
        """Load rules from the `brand_prefixes` table in `data_dir`."""
        return cls.from_brands(read_table(spark, data_dir, "brand_prefixes"))

    @property
    def schema(self) -> StructType:
        """Schema of the 22 standardized columns under these rules."""
        return device_schema(self.corrected)

    @property
    def fingerprint(self) -> str:
        """Hash of these rules, used to track which rules each stored partition was built with."""
        return hashlib.sha256(
            repr((sorted(self.prefixes.items()), self.corrected)).encode()
        ).hexdigest()[:16]

    def is_listed(self) -> Column:
        """Return whether a listing's brand is in the allowlist; null if the listing has no name."""
        return brand_of(F.col("mobile_name")).isin(*self.prefixes)

    def attributes(self) -> dict[str, Column]:
        """Return the column expressions that parse the model and the 19 attributes from a listing."""
        return standard_attributes() | (
            corrected_attributes() if self.corrected else {}
        )
