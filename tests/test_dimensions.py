"""Tests for surrogate key assignment across multiple dimensions, checked against a plain Python reference."""

import random

from shelfmill import schemas
from shelfmill.operators.dimensions import DimensionMembers, distinct_texts, encode
from shelfmill.plans.star import GPU, SCREEN
from tests.support import assert_rows, frame


def test_new_surrogate_keys_start_after_max_stored_id(spark, at_any_size):
    rng = random.Random(7)
    gpus = [
        (rng.choice(["Aldo", "Marvok", "Zelqor"]), f"X{rng.randrange(30)}")
        for _ in range(100)
    ]
    rows = [(n, " ".join(gpu), "HD  1366x768") for n, gpu in enumerate(gpus)] + [
        (-1, None, "HD 1366x768")
    ]
    listings_df = frame(
        spark, "row_no long, gpu string, screen_resolution string", rows
    )
    # The maximum ID belongs to the duplicate row of a member that is stored twice.
    stored_dimensions = {
        GPU: frame(
            spark, schemas.GPU, [(40, *gpus[0]), (3, *gpus[0]), (-5, "Unused", "chip")]
        ),
        SCREEN: frame(spark, schemas.SCREEN, [(-9, "1366x768", "HD")]),
    }
    members = DimensionMembers(
        stored_dimensions, distinct_texts(listings_df, stored_dimensions)
    )

    new_ids = {gpu: n for n, gpu in enumerate(sorted(set(gpus) - {gpus[0]}), start=41)}
    assert_rows(members.new_rows(GPU), [(n, *gpu) for gpu, n in new_ids.items()])
    assert members.has_new(GPU) and not members.has_new(SCREEN)

    text_ids = members.text_ids()
    encoded_df = encode(listings_df, [GPU, SCREEN], text_ids)
    assert_rows(
        encoded_df,
        [(n, new_ids.get(gpu, 3), -9) for n, gpu in enumerate(gpus)] + [(-1, None, -9)],
    )
