"""Column expressions and task-side helpers shared by sources and operators."""

from kestrel.functions.text import NUMBER_PATTERN, is_blank, tab_fields, trim_space

__all__ = ["NUMBER_PATTERN", "is_blank", "tab_fields", "trim_space"]
