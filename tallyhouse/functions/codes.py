"""Code tables of the business and the expressions that decode them.

The tables are plain dictionaries so that a deployment can pass its own;
the defaults below are the chain's current settings. Codes compare exactly:
case and surrounding spaces matter, and codes are always compared as text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Airport-style city code of a store -> region label. Other codes give NULL.
REGION_BY_CITY = {
    "SGN": "(VN)SOUTH", "BDG": "(VN)SOUTH",
    "HAN": "(VN)NORTH", "HPH": "(VN)NORTH",
    "CXR": "(VN)CENTRAL", "DAN": "(VN)CENTRAL",
    "PNH": "(KH)CAMBODIA",
    "BGL": "(IN)INDIA",
    "TYO": "(JP)JAPAN",
}

# Ordering channel code of the first kitchen order line -> channel label.
# NULL means the till itself (POS); any code not listed is "Unknown". The two
# own-brand channels take their labels from parameters (see order_channel).
OWN_DELIVERY = "Own Delivery"
OWN_BYOD = "Own BYOD"
ORDER_CHANNELS = {
    "0": "POS", "5": "Handy", "6": "TTO",
    "8": OWN_DELIVERY, "9": OWN_DELIVERY,
    "B": "Capichi BYOD", "D": "Capichi Delivery",
    "O": OWN_BYOD,
}
UNKNOWN_CHANNEL = "Unknown"

# Seat table type code -> label. Other codes give NULL.
TABLE_TYPES = {"0": "Dine-in", "1": "Take-away", "2": "Delivery"}

# Service type rules, tried in order: store-code prefixes first, then a store
# and till number pair; everything else is a restaurant.
SERVICE_PREFIX_RULES = [("005", "Delivery Hub"), ("002", "Cafe")]
SERVICE_TILL_RULES = [("001023", "003", "Pizza Land"), ("001017", "003", "Bar")]
DEFAULT_SERVICE_TYPE = "Restaurant"


def decode(code: Column, mapping: Mapping[str, str],
           default: Column | str | None = None) -> Column:
    """CASE WHEN chain mapping text codes to labels, one branch per label."""
    by_label: dict[str, list[str]] = {}
    for key, label in mapping.items():
        by_label.setdefault(label, []).append(key)
    expr = None
    for label, keys in by_label.items():
        cond = code.isin(*keys)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def region(city: Column, mapping: Mapping[str, str] = REGION_BY_CITY) -> Column:
    """Region label of a store's city code; NULL when the code is not mapped."""
    return decode(city, mapping)


def order_channel(orderby: Column, own_delivery: str = OWN_DELIVERY,
                  own_byod: str = OWN_BYOD,
                  mapping: Mapping[str, str] | None = None) -> Column:
    """Channel label of an ``orderby`` code: NULL is POS, unlisted is Unknown."""
    if mapping is None:
        mapping = {**ORDER_CHANNELS, "8": own_delivery, "9": own_delivery,
                   "O": own_byod}
    return decode(F.coalesce(orderby, F.lit("0")), mapping, UNKNOWN_CHANNEL)


def order_channel_labels(own_delivery: str = OWN_DELIVERY, own_byod: str = OWN_BYOD) -> list[str]:
    """Every label :func:`order_channel` can return, in code-table order."""
    mapping = {**ORDER_CHANNELS, "8": own_delivery, "9": own_delivery, "O": own_byod}
    return list(dict.fromkeys([*mapping.values(), UNKNOWN_CHANNEL]))


def table_type(code: Column, mapping: Mapping[str, str] = TABLE_TYPES) -> Column:
    """Table type label; NULL for unmapped codes or unmatched tables."""
    return decode(code, mapping)


def service_type(storecode: Column, posno: Column | None = None,
                 prefix_rules: Sequence[tuple[str, str]] = tuple(SERVICE_PREFIX_RULES),
                 till_rules: Sequence[tuple[str, str, str]] = tuple(SERVICE_TILL_RULES),
                 default: str = DEFAULT_SERVICE_TYPE) -> Column:
    """Service type by store prefix, then by store and till (when given)."""
    expr = None
    for prefix, label in prefix_rules:
        cond = storecode.startswith(prefix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if posno is not None:
        for store, till, label in till_rules:
            cond = (storecode == store) & (posno == till)
            expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    if expr is None:
        return F.lit(default)
    return expr.otherwise(default)
