"""Column expressions shared by the operators: all built-in, JVM-side and codegen-friendly."""

from contrail.functions.text import (
    airport_code,
    digits_only_int,
    log_field,
    strip_control,
    text_or_null,
    time_from_millis,
)
from contrail.functions.geo import arc_km, central_angle_cos, whole_km

__all__ = [
    "airport_code",
    "digits_only_int",
    "log_field",
    "strip_control",
    "text_or_null",
    "time_from_millis",
    "arc_km",
    "central_angle_cos",
    "whole_km",
]
