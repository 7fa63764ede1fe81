"""Column expressions: all JVM-side, so they stay inside whole-stage codegen."""

from cardflow.functions.casts import event_time, text_to_cents_decimal, text_to_long, trim_space
from cardflow.functions.zips import location_ok, zip_of

__all__ = ["event_time", "text_to_cents_decimal", "text_to_long", "trim_space", "location_ok", "zip_of"]
