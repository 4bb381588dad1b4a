"""Tests that broadcast objects work on executors without the package installed."""

import subprocess
import sys
from pathlib import Path

from basketcast.llm.batches import broadcast_with_code
from basketcast.llm.prefix_crc import PrefixCrc

STANDALONE_WORKER_SCRIPT = """
import pickle, sys, zlib, numpy
sys.modules["basketcast"] = None
crc = pickle.load(sys.stdin.buffer)
assert crc.scan(numpy.frombuffer(b"text", numpy.uint8))[-1] == zlib.crc32(b"text")
"""


def test_broadcast_object_works_without_package_installed(spark):
    broadcast = broadcast_with_code(spark, PrefixCrc())
    payload = Path(broadcast._path).read_bytes()
    subprocess.run(
        [sys.executable, "-c", STANDALONE_WORKER_SCRIPT],
        input=payload,
        check=True,
        timeout=60,
    )
