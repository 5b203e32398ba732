from pyspark.sql import functions as F

from tunestar.plans import sequences
from tunestar.plans.warehouse import Warehouse
from tunestar.schemas import LEVEL_HISTORY
from tunestar.sources import raw


def test_late_batches_give_the_history_of_one_full_build(spark, sf_small, scratch):
    events = raw.log_events(spark, sf_small)
    wh = Warehouse(spark, scratch)
    late = F.col("ts") % 3 == 0   # rows from everywhere in time arrive first
    for name, rows in (("b", events.where(late)), ("a", events.where(~late)), ("b", events.where(late))):
        sequences.update_level_history(wh, rows, name)
    whole = sequences.user_level_history_job(spark, sf_small)
    assert sorted(map(tuple, wh.read(LEVEL_HISTORY).collect()), key=repr) == sorted(map(tuple, whole.collect()), key=repr)
