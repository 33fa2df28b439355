"""Map each list's columns to the output headers expected by the mailing service."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from rosterpost.operators.columns import MissingColumnsError
from rosterpost.operators.lookup import RepeatedKeyError
from rosterpost.sources.layouts import LIST_EXPORTS

MAX_ENTRIES = 10_000

# A header map can refer to a column by its source header or, for derived columns, by one of these labels.
_COLUMN_BY_LABEL = {
    field.header: field.name for layout in LIST_EXPORTS for field in layout.fields
} | {
    "Email": "email",
    "Work Email": "email",
    "Program Active": "in_program",
    "Contract Code": "contract_code",
    "Work Address": "work_address",
    "Local President": "is_president",
    "Local Executive Board Member": "is_board_member",
    "Policy Committee Delegate": "is_delegate",
    "Steward": "is_steward",
    "Local Officer": "is_officer",
}
_OTHER_LIST = {"work": "personal", "personal": "work"}


class HeaderMap:
    """For the work and the personal list, the columns it must have and their written headers."""

    def __init__(self, headers_by_list: Mapping[str, Mapping[str, str]]):
        self._halves = headers_by_list

    @classmethod
    def from_table(
        cls, df: DataFrame, source_headers: Mapping[str, str] | None = None
    ) -> "HeaderMap":
        """Build a header map from the ``from_work``, ``to_work``, ``from_personal`` and ``to_personal`` columns.

        ``source_headers`` overrides the default export headers, keyed by column name.
        """
        rows = df.take(MAX_ENTRIES + 1)
        if len(rows) > MAX_ENTRIES:
            raise ValueError(
                f"a header map has one row per list column, not over {MAX_ENTRIES}"
            )
        column_by_label = dict(_COLUMN_BY_LABEL)
        for layout in LIST_EXPORTS:
            renamed = layout.with_headers(source_headers or {})
            column_by_label |= {
                new: _COLUMN_BY_LABEL[default]
                for new, default in zip(renamed.headers, layout.headers)
            }
        headers_by_list: dict[str, dict[str, str]] = {
            list_name: {} for list_name in _OTHER_LIST
        }
        for list_name, list_headers in headers_by_list.items():
            for row in rows:
                label = row[f"from_{list_name}"]
                header = row[f"to_{list_name}"]
                if (
                    list_headers.setdefault(column_by_label.get(label, label), header)
                    != header
                ):
                    raise RepeatedKeyError(
                        f"the header map gives {label!r} two {list_name} headers"
                    )
        return cls(headers_by_list)

    def require(self, columns_by_list: Mapping[str, Sequence[str]]) -> None:
        """Raise :class:`MissingColumnsError` listing all mapped columns missing from the given lists, if any."""
        missing_by_list = {
            f"the {list_name} list": missing
            for list_name, columns in columns_by_list.items()
            if (missing := set(self._halves[list_name]).difference(columns))
        }
        if missing_by_list:
            raise MissingColumnsError(missing_by_list)

    def headers(self, list_name: str) -> dict[str, str]:
        """Return output headers by column name. ``other_email`` uses the other list's email header."""
        other_headers = self._halves[_OTHER_LIST[list_name]]
        return {
            "other_email": other_headers.get("email", "other_email"),
            **self._halves[list_name],
        }
