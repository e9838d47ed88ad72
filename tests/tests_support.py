"""Helpers shared by the tests."""

import glob
import os

from lexiframe.sources import fs


def read_part_lines(folder: str) -> list[str]:
    """All lines of a text output, part files in name order."""
    out = []
    for path in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(path, encoding="utf-8", newline="") as fh:
            body = fh.read()
        # Split at LF only: tokens may hold vertical tabs and other breaks.
        out.extend(body.split("\n")[:-1] if body else [])
    return out


def scratch_children(spark, prefix: str) -> list[str]:
    """Folders under the scratch root whose names start with ``prefix``."""
    root = f"{fs.scratch_root(spark)}/lexiframe"
    return [n for n in fs.list_names(spark, root) if n.startswith(prefix)]
