"""Folders of the test tables."""

from __future__ import annotations

import os


def folder(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, name)
