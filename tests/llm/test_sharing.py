import subprocess
import sys

import pyarrow as pa

from quayside.llm.batches import Texts
from quayside.llm.pieces import load_piece_model
from quayside.llm.sharing import broadcast_model

STANDALONE_SCRIPT = """
import pickle, sys
sys.modules["quayside"] = None
model, texts = pickle.load(open(sys.argv[1], "rb"))
print(model.encode(texts).data.tobytes().hex())
"""


def test_broadcast_model_works_without_package_installed(spark, tmp_path):
    model = load_piece_model()
    texts = Texts.of(pa.array([" some words"]))
    broadcast = broadcast_model(spark, (model, texts))
    command = [sys.executable, "-c", STANDALONE_SCRIPT, broadcast._path]
    stdout = subprocess.check_output(command, cwd=tmp_path, text=True)
    assert bytes.fromhex(stdout) == model.encode(texts).data.tobytes() != b""
