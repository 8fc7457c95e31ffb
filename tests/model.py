"""A plain-Python model of document decoding and repair, for brute-force checks.

It follows the documented rules one document at a time with Python's re
module, independently of the Spark column expressions under test.
"""

from __future__ import annotations

import re

CONJUNCTIONS = ("dan", "atau", "serta", "untuk", "ke", "dari", "pada")


def scanned(path: str, folder: str = "source") -> bool:
    prefix = folder + "/"
    return path.startswith(prefix) and "/" not in path[len(prefix):] and path.lower().endswith(".pdf")


def pages(content: bytes):
    if not content:
        return [], "unreadable"
    try:
        return content.decode("utf-8").split("\f"), None
    except UnicodeDecodeError:
        return [], "unreadable"


def step1(page: str) -> str:
    return re.sub(r"([a-zA-Z])\s([a-z])", r"\1\2", page)


def step2(page: str) -> str:
    out = step1(page)
    for word in CONJUNCTIONS:
        out = re.sub(r"([a-z])(" + word + r"\b)", r"\1 \2", out, flags=re.IGNORECASE)
    return out


def step3(page: str) -> str:
    return re.sub(r"([a-z])([A-Z])", r"\1 \2", step2(page))


def step4(page: str) -> str:
    return re.sub(r"\s+", " ", step3(page)).strip()


def document_text(content: bytes) -> str:
    ps, err = pages(content)
    if err:
        return ""
    return "".join(step4(p) + "\n" for p in ps)
