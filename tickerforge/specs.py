"""Declarative description of the five entities.

One spec per entity holds everything the generic operators need: the JSON
keys of the raw envelope, the typed bronze fields, the silver columns and key,
the landing columns with their types and length limits, and the silver
columns that the data-quality suite checks.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class JsonField:
    """A bronze column read from one top-level JSON key.

    kind is ``text`` (string, '' by default), ``int`` (64-bit integer cut
    toward zero, 0 by default) or ``float`` (double, 0.0 by default).
    """

    name: str
    key: str
    kind: str


@dataclass(frozen=True)
class Entity:
    name: str
    raw_table: str
    json_keys: tuple[str, ...]
    json_numeric_keys: frozenset[str]
    bronze: tuple[JsonField, ...]
    silver_model: str
    silver_columns: tuple[str, ...]
    silver_key: tuple[str, ...]
    dated: bool
    not_null: tuple[str, ...]
    unique: tuple[str, ...]
    landing_columns: tuple[tuple[str, str], ...]
    landing_key: tuple[str, ...]
    length_limits: dict[str, int] = field(default_factory=dict)

    @property
    def bronze_columns(self) -> list[str]:
        return [f.name for f in self.bronze]

    @property
    def landing_names(self) -> list[str]:
        return [n for n, _ in self.landing_columns]

    @property
    def has_id(self) -> bool:
        return "id" in self.landing_names


def _t(*names: str) -> tuple[JsonField, ...]:
    return tuple(JsonField(n, n, "text") for n in names)


BASIC_INFO = Entity(
    name="basic_info",
    raw_table="raw_basic_info",
    json_keys=("symbol", "industry", "sector", "employee_count", "city", "phone", "state", "country",
               "website", "address"),
    json_numeric_keys=frozenset({"employee_count"}),
    bronze=(*_t("symbol", "industry", "sector"), JsonField("employee_count", "employee_count", "int"),
            *_t("city", "phone", "state", "country", "website", "address")),
    silver_model="silver_basic_info",
    silver_columns=("symbol", "industry", "sector", "employee_count", "city", "phone", "state", "country",
                    "website", "address"),
    silver_key=("symbol",),
    dated=False,
    not_null=("symbol", "industry", "sector", "employee_count", "country"),
    unique=("symbol",),
    landing_columns=(("symbol", "string"), ("industry", "string"), ("sector", "string"),
                     ("employee_count", "int"), ("city", "string"), ("phone", "string"), ("state", "string"),
                     ("country", "string"), ("website", "string"), ("address", "string")),
    landing_key=("symbol",),
    # Landing column widths (VARCHAR limits of the keyed landing tables).
    length_limits={"symbol": 10, "industry": 100, "sector": 100, "city": 100, "phone": 15, "state": 50,
                   "country": 50, "website": 255, "address": 255},
)

PRICE_DATA = Entity(
    name="price_data",
    raw_table="raw_price_data",
    json_keys=("id", "symbol", "date", "open", "high", "low", "close", "volume"),
    json_numeric_keys=frozenset({"id", "open", "high", "low", "close", "volume"}),
    bronze=(JsonField("symbol", "symbol", "text"), JsonField("date", "date", "text"),
            JsonField("open_price", "open", "float"), JsonField("high_price", "high", "float"),
            JsonField("low_price", "low", "float"), JsonField("close_price", "close", "float"),
            JsonField("volume", "volume", "int")),
    silver_model="silver_price_data",
    silver_columns=("symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume"),
    silver_key=("symbol", "date"),
    dated=True,
    not_null=("symbol", "date", "open_price", "high_price", "low_price", "close_price", "volume"),
    unique=(),
    landing_columns=(("id", "bigint"), ("symbol", "string"), ("date", "date"), ("open", "double"),
                     ("high", "double"), ("low", "double"), ("close", "double"), ("volume", "bigint")),
    landing_key=("symbol", "date"),
    length_limits={"symbol": 10},
)

FUNDAMENTALS = Entity(
    name="fundamentals",
    raw_table="raw_fundamentals",
    json_keys=("id", "symbol", "assets", "debt", "invested_capital", "shares_issued"),
    json_numeric_keys=frozenset({"id", "assets", "debt", "invested_capital", "shares_issued"}),
    bronze=(JsonField("symbol", "symbol", "text"), JsonField("assets", "assets", "float"),
            JsonField("debt", "debt", "float"), JsonField("invested_capital", "invested_capital", "float"),
            JsonField("shares_issued", "shares_issued", "int")),
    silver_model="silver_fundamentals",
    silver_columns=("symbol", "assets", "debt", "invested_capital", "shares_issued", "assets_float",
                    "debt_float", "invested_capital_float", "shares_issued_int"),
    silver_key=("symbol",),
    dated=False,
    not_null=("symbol", "assets", "debt", "invested_capital", "shares_issued"),
    unique=("symbol",),
    landing_columns=(("id", "bigint"), ("symbol", "string"), ("assets", "double"), ("debt", "double"),
                     ("invested_capital", "double"), ("shares_issued", "double")),
    landing_key=("symbol",),
    length_limits={"symbol": 10},
)

HOLDERS = Entity(
    name="holders",
    raw_table="raw_holders",
    json_keys=("id", "date", "holder", "shares", "value", "symbol"),
    json_numeric_keys=frozenset({"id", "shares", "value"}),
    bronze=(JsonField("symbol", "symbol", "text"), JsonField("holder", "holder", "text"),
            JsonField("shares", "shares", "int"), JsonField("value", "value", "float"),
            JsonField("date", "date", "text")),
    silver_model="silver_holders",
    silver_columns=("symbol", "holder", "shares", "value", "date"),
    silver_key=("symbol", "holder", "date"),
    dated=True,
    not_null=("symbol", "holder", "shares", "value", "date"),
    unique=(),
    landing_columns=(("id", "bigint"), ("date", "date"), ("holder", "string"), ("shares", "bigint"),
                     ("value", "double"), ("symbol", "string")),
    landing_key=("symbol", "date", "holder"),
    length_limits={"holder": 255, "symbol": 10},
)

RATINGS = Entity(
    name="upgrades_downgrades",
    raw_table="raw_upgrades_downgrades",
    json_keys=("id", "date", "firm", "to_grade", "from_grade", "action", "symbol"),
    json_numeric_keys=frozenset({"id"}),
    bronze=_t("symbol", "firm", "to_grade", "from_grade", "action", "date"),
    silver_model="silver_upgrades_downgrades",
    silver_columns=("symbol", "firm", "from_grade", "to_grade", "action", "date"),
    silver_key=("symbol", "firm", "date"),
    dated=True,
    not_null=("symbol", "firm", "from_grade", "to_grade", "action", "date"),
    unique=(),
    landing_columns=(("id", "bigint"), ("date", "date"), ("firm", "string"), ("to_grade", "string"),
                     ("from_grade", "string"), ("action", "string"), ("symbol", "string")),
    landing_key=("symbol", "date", "firm"),
    length_limits={"firm": 255, "to_grade": 255, "from_grade": 255, "action": 50, "symbol": 10},
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (BASIC_INFO, PRICE_DATA, FUNDAMENTALS, HOLDERS, RATINGS)}

# Years kept by the silver layer, and the price extraction window [start, end).
SILVER_YEARS = (2023, 2024)
PRICE_WINDOW = ("2023-01-01", "2024-12-31")
