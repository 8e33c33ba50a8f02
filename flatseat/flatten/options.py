"""Options that control the rows and columns of the wide offer table."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from flatseat.functions.pricings import DEFAULT_ANNOTATION_NAMES, ROW_PREFIX
from flatseat.functions.scope import Match

CHOICES = {
    "match": ("any", "all"),
    "seat_scope": ("message", "leg"),
    "ptcs": ("first", "all"),
}


@dataclass(frozen=True)
class FlattenOptions:
    """Options for flattening messages into rows.

    Attributes:
        match: With "any", a reference applies if its journey flag is set to any value or if it
            matches the passenger or the segment. With "all", the flag must be true, or every
            identifier that the reference specifies must match.
        seat_scope: Count the seats of the whole "message" on every row, or of the row's "leg".
        ptcs: Attach offers to the "first" passenger type code of each passenger, or to "all".
        keep_empty: Keep a row with nulls where a missing passenger, leg, attribute, seat, pricing,
            annotation or ID would otherwise cause it to be dropped.
        leg_fields: Include the eight leg fields in addition to the segment fields.
        itinerary: Add the distance, duration, aircraft and aircraft family of the row's leg, taken
            from the pricing's first service.
        row_vectors: Add `table_names` and integer `table_rows`, with one entry per row annotation.
        annotation_prefix: Keep annotations with this prefix, labelled by table code.
        annotation_names: Additional annotations to keep under their original names.
        number_clashes: When discovered column names differ only in case, add a numeric suffix to
            the less frequent ones instead of raising `NameClashError`.
    """

    match: Match = "any"
    seat_scope: Literal["message", "leg"] = "message"
    ptcs: Literal["first", "all"] = "first"
    keep_empty: bool = False
    leg_fields: bool = False
    itinerary: bool = False
    row_vectors: bool = False
    annotation_prefix: str = ROW_PREFIX
    annotation_names: Sequence[str] = DEFAULT_ANNOTATION_NAMES
    number_clashes: bool = True

    def __post_init__(self) -> None:
        for name, choices in CHOICES.items():
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {choices}, not {getattr(self, name)!r}"
                )


DEFAULT_OPTIONS = FlattenOptions()
