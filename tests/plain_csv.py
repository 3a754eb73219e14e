"""Sequential reference implementation for splitting a CSV file into records."""

import re

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
RECORD_PATTERN = re.compile(rf"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+(?=[\r\n]|\Z)")
_LINE = re.compile(r"[^\r\n]*")
_LINE_END = re.compile(r"\r\n|\r|\n")


def split_csv_records(content: str) -> list[tuple[int, str]]:
    """Return the starting line number and text of each record, beginning with the header."""
    content = content.removeprefix("\ufeff")
    records = []
    position = 0
    line_number = 1
    while position < len(content):
        text = (
            RECORD_PATTERN.match(content, position) or _LINE.match(content, position)
        )[0]
        if records or text.strip():
            records.append((line_number, text))
        position += len(text) + 1 + content.startswith("\r\n", position + len(text))
        line_number += 1 + len(_LINE_END.findall(text))
    return records
