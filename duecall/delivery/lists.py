"""Create call lists in the dialer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duecall.delivery.outbox import Outbox
from duecall.delivery.payloads import list_creations
from duecall.delivery.transport import Dialer
from duecall.operators.responses import created_list_id
from duecall.session import materialize


def create_lists(lists: DataFrame, outbox: Outbox, dialer: Dialer) -> DataFrame:
    """Create each ``list_id`` once; see :func:`list_creations` for the schema of ``lists``.

    Adds the request ``payload`` and the new ``mailing_id``, which is null if the dialer
    rejected the list or responded without an id.
    """
    outbox.queue(list_creations(outbox.unqueued(lists, "list_id")))
    outbox.send(dialer)
    mailing_id = F.when(F.col("outcome") == "ok", created_list_id()).alias("mailing_id")
    responses = outbox.results().select(
        F.explode("item_ids").alias("list_id"), mailing_id, "payload"
    )
    return materialize(responses.join(lists, "list_id"))
