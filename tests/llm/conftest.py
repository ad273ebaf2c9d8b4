import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)
# Python workers import the operators from here.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, *filter(None, [os.environ.get("PYTHONPATH")])])


@pytest.fixture(scope="session")
def spark():
    from tidelog.session import build_session
    s = build_session("local[4]", app_name="tidelog-tests", shuffle_partitions=4,
                      extra={"spark.ui.enabled": "false", "spark.checkpoint.dir": tempfile.mkdtemp(prefix="tidelog-test-ckpt-"),
                             "spark.sql.streaming.stopActiveRunOnRestart": "true"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def documents(spark):
    """Small made-up documents: copies, near copies, shared passages and lines,
    and odd rows (nulls, repeated ids, empty and very long texts), with a
    column that clashes with results."""
    import random
    rnd = random.Random(3)
    words = ["".join(rnd.choice("abcdefgé") for _ in range(rnd.randrange(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rnd.choice(words) for _ in range(n))
    passage, line = prose(60), "  Subscribe NOW \t"
    texts = [prose(rnd.randrange(1, 90)) for _ in range(60)]
    texts += [t for t in texts[:10] for _ in range(2)]
    for t in texts[10:25]:
        changed = t.split(" ")
        changed[rnd.randrange(len(changed))] = "changed"
        texts.append(" ".join(changed))
    texts += [prose(9) + "  \n" + passage + " " + prose(7) for _ in range(8)]
    texts += [prose(5) + "\n" + line.upper() + "\n" + prose(6) + "\n\n" for _ in range(12)]
    texts += [None, "", " ", "\n", "x", "日本語 text 🎉", "ab" * 3000, passage * 40, "don't  stop\r\n now!! 12345"]
    rows = [(i, t, "kept before") for i, t in enumerate(texts)]
    rnd.shuffle(rows)
    rows += [(None, texts[3], "null id"), (None, None, None), rows[0], (rows[1][0], "another text with the same id", "")]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string")


@pytest.fixture(scope="session")
def rows(documents):
    return [(r.doc_id, r.text or "") for r in documents.collect()]
