"""Order-aware DataFrame operators that stay correct and balanced when one key holds most rows."""

from aidmart.operators.ordering import file_order, first_per_key, mark_repeats, neighbour_in_order, number_in_order

__all__ = ["file_order", "first_per_key", "mark_repeats", "neighbour_in_order", "number_in_order"]
