"""Example external stage: split each sentence into words.

Reads ``<sentence_id><TAB><base64 of the UTF-8 text>`` lines on stdin
(``\\N`` for a null text) and writes one JSON object per word on stdout:
``{"sentence_id": ..., "pos": ..., "word": ...}``. Words follow the legacy
splitter: split at every space, trailing empty words dropped, text without
spaces is one word even if empty, all-space or null text gives none.
"""

import base64
import json
import sys


def words(text):
    if text is None:
        return []
    stripped = text.rstrip(" ")
    if text != "" and stripped == "":
        return []
    return stripped.split(" ")


def main() -> None:
    out = sys.stdout
    for raw in sys.stdin:
        sid, _, encoded = raw.rstrip("\n").partition("\t")
        text = None if encoded == "\\N" else base64.b64decode(encoded).decode("utf-8")
        for pos, word in enumerate(words(text)):
            out.write(json.dumps({"sentence_id": int(sid), "pos": pos, "word": word}) + "\n")


if __name__ == "__main__":
    main()
