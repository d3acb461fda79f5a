"""Column expressions shared by the operators; all are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from brisa.functions.text import (
    decimal_comma,
    file_scope,
    iso_date,
    path_day,
    whole_number,
)
from brisa.functions.stats import pearson

__all__ = ["decimal_comma", "file_scope", "iso_date", "path_day", "whole_number", "pearson"]
