"""Helpers for tests that stage small files for a stream."""

import os


def write_text_file(folder, name, lines, mtime):
    """A text file of ``lines`` each ended by a newline, modified at ``mtime``."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("".join(line + "\n" for line in lines))
    os.utime(path, (mtime, mtime))
    return path
