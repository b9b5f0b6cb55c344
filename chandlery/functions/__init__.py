"""Column expressions shared by the jobs; all run JVM-side inside codegen."""

from chandlery.functions.text import blank, code_value, strip_ws
from chandlery.functions.money import div_round_half_away
from chandlery.functions.calendar import WEEKDAY_NAMES, iso_weekday, month_start, weekday_name

__all__ = [
    "blank", "code_value", "strip_ws", "div_round_half_away",
    "WEEKDAY_NAMES", "iso_weekday", "month_start", "weekday_name",
]
