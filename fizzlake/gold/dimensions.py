"""The four dimensions of the gold star schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fizzlake.functions.calendar import month_name, quarter_of
from fizzlake.functions.conditions import all_not_null
from fizzlake.operators.numbering import add_row_number
from fizzlake.schemas import DATE, INT, REGION, STRING, TRADE_GROUP, struct


@dataclass(frozen=True, eq=False)
class Dimension:
    """A dimension with one member per distinct ``natural_key`` value in silver."""

    name: str
    key: str
    natural_key: tuple[str, ...]
    schema: StructType
    attributes: Callable[[], dict[str, Column]]

    @property
    def table_name(self) -> str:
        return f"dim_{self.name}"

    def members(self, df: DataFrame) -> DataFrame:
        return df.select(*self.natural_key).distinct()

    def with_keys(self, members: DataFrame, start_key: int = 0) -> DataFrame:
        """Build dimension rows with deterministic surrogate keys, assigned in natural key order."""
        return self._described(members, start_key).to(self.schema)

    def build(self, silver: DataFrame) -> DataFrame:
        return self.with_keys(self.members(silver))

    def build_counted(self, silver: DataFrame) -> DataFrame:
        """Like :meth:`build`, plus each member's silver row ``count``. Cheap to re-read."""
        return self._described(silver.groupBy(*self.natural_key).count())

    def is_resolvable(self) -> Column:
        """Check whether a silver row can match a member without a null-safe join."""
        return all_not_null(*self.natural_key)

    def _described(self, members: DataFrame, start_key: int = 0) -> DataFrame:
        numbered = add_row_number(members, self.natural_key, self.key, start_key)
        return numbered.withColumns(self.attributes())


def _calendar_attributes() -> dict[str, Column]:
    """Return the time dimension's derived columns.

    Quarter and month name use ``sale_month`` rather than ``sale_date``, since reports group by it.
    """
    month = F.col("sale_month")
    return {
        "day_of_month": F.dayofmonth("sale_date"),
        "quarter_no": quarter_of(month),
        "month_name": month_name(month),
        "day_of_week": F.dayofweek("sale_date"),
        "day_name": F.date_format("sale_date", "EEEE"),
    }


def _label_dimension(name: str, label_col: str, category_col: str) -> Dimension:
    """Define a single-label dimension. The category is null because no feed provides it yet."""
    key = f"{name}_key"
    schema = struct(**{key: INT, label_col: STRING, category_col: STRING})
    return Dimension(
        name, key, (label_col,), schema, lambda: {category_col: F.lit(None)}
    )


TIME = Dimension(
    "time",
    "date_key",
    ("sale_date", "sale_year", "sale_month"),
    struct(
        date_key=INT,
        sale_date=DATE,
        sale_year=INT,
        sale_month=INT,
        day_of_month=INT,
        quarter_no=INT,
        month_name=STRING,
        day_of_week=INT,
        day_name=STRING,
    ),
    _calendar_attributes,
)
BRANDS = _label_dimension("brand", "brand_nm", "brand_category")
TRADE_GROUPS = _label_dimension("trade_group", TRADE_GROUP, "trade_type")
REGIONS = _label_dimension("region", REGION, "region_type")

LABEL_DIMENSIONS = (BRANDS, TRADE_GROUPS, REGIONS)
DIMENSIONS = (TIME, *LABEL_DIMENSIONS)
