import subprocess
import sys

from pyspark import cloudpickle

from starload.llm import (
    attention,
    fenwick,
    html_lines,
    infilling,
    language,
    passages,
    quality,
    tokens,
)


def test_task_code_unpickles_without_package_installed():
    task_callables = [
        attention.AttentionNetwork,
        fenwick.FenwickForest,
        html_lines.text_lines,
        infilling.BlockIndex,
        language.LanguageModel,
        passages.Passages,
        quality.QualityModel,
        tokens.Tokenizer,
    ]
    script = "import pickle, sys; sys.modules['starload'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(task_callables),
        check=True,
    )
