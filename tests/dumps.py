"""Small hand-made dump and daily files for the tests (made up for the tests)."""

from __future__ import annotations

import gzip
import os

# File name -> lines. Covers language folding (en.m, commons.m), a tab and a
# double space, malformed counts, a one-field line, an older processed copy and
# a per-project totals file, both of which the roll-up must skip.
HOURLY_FILES = {
    "pageviews-20240101-000000.gz": [
        "en Red_Fox 3 0",
        "en.m Red_Fox 4 0",
        "de Red_Fox 5 0",
        "en Red-Fox 2 0",
        "commons.m Main_Page 7 0",
        "co Main_Page 1 0",
        "en Broken n/a 0",
        "en Short",
        "en",
    ],
    "pageviews-20240101-010000.gz": [
        "en   Red_Fox 1",
        'fr "Café",_Paris\t6 0',
    ],
    "pageviews-20240102-000000.gz": [
        "en Red_Fox 10 0",
        "de red_fox 10 0",
        "co Main_Page 2 0",
    ],
    "pageviews-20240103-000000.gz": [
        "en Main_Page 9 0",
    ],
    "pageviews-20240101-020000.gz_proc": [
        "en Red_Fox 1000 0",
    ],
    "projectviews-20240101-000000.gz": [
        "en - 1000 0",
    ],
}


def write_gzip_lines(path: str, lines: list[str]) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="\n") as out:
        for line in lines:
            out.write(line + "\n")


def write_dump_folder(root: str, names=None) -> str:
    """Write the hourly files (all, or those named) under ``root/2024/2024-01``."""
    for name, lines in HOURLY_FILES.items():
        if names is None or name in names:
            write_gzip_lines(os.path.join(root, "2024", "2024-01", name), lines)
    return root
