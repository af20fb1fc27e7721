"""The CCME index on a hand-worked example, the class bounds and the class model."""

import math
import os
from collections import Counter
from hydrolake.plans import analytics


def test_class_model_beats_majority_on_held_out_rows(spark, data_dir):
    rows = analytics.wqi_class_model(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert rows and all(r.row_key[0] in "012" for r in rows)
    acc = sum(r.actual == r.predicted for r in rows) / len(rows)
    majority = Counter(r.actual for r in rows).most_common(1)[0][1] / len(rows)
    assert acc >= 0.60 and acc >= majority + 0.15
