"""File-backed stand-ins for a key-value store, a search index and a live channel.

They are made up for the tests: each client appends what it receives to a
JSON-lines file so the test can read back exactly what was written.
"""

import json
import os
import time


class FileHashClient:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"hash-{os.getpid()}-{id(self)}.jsonl")

    def hset_many(self, name, mapping):
        with open(self.path, "a") as f:
            for k, v in mapping.items():
                f.write(json.dumps({"name": name, "field": k, "value": v}) + "\n")


class FileIndexClient:
    """Rejects documents whose id is in ``reject_ids``."""

    def __init__(self, folder, reject_ids=()):
        self.path = os.path.join(folder, f"index-{os.getpid()}-{id(self)}.jsonl")
        self.reject_ids = set(reject_ids)

    def upsert_many(self, index, docs):
        failed = [i for i in docs if i in self.reject_ids]
        with open(self.path, "a") as f:
            for i, doc in docs.items():
                if i not in self.reject_ids:
                    f.write(json.dumps({"index": index, "id": i, "doc": doc, "at": time.time_ns()}) + "\n")
        return failed


class FileChannelClient:
    def __init__(self, folder):
        self.path = os.path.join(folder, f"channel-{os.getpid()}-{id(self)}.jsonl")

    def send(self, text):
        with open(self.path, "a") as f:
            f.write(text + "\n")


def read_lines(folder, prefix):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(prefix):
            with open(os.path.join(folder, name)) as f:
                out += [json.loads(line) if line.startswith("{") and prefix != "channel" else line.strip()
                        for line in f if line.strip()]
    return out
