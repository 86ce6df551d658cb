"""Inject reproducible errors into clean data to test cleaning rules at scale."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmill.functions.randomness import KeyedRandom
from shelfmill.functions.units import append_unit

# Inserted characters are sampled from this range; shifted characters wrap around within ASCII.
FIRST_INSERTED, LAST_INSERTED = "A", "z"
ASCII_SIZE = 128


def with_typo(
    text: Column, draws: KeyedRandom, salt: str, probability: float
) -> Column:
    """Inject one typo with the given probability, leaving strings shorter than two characters unchanged.

    Half of the typos shift a character code up or down by one, and half insert a character.
    """
    position = draws.integer(f"{salt} place", 1, F.length(text)).cast("int")
    delta = F.when(draws.chance(f"{salt} direction", 0.5), 1).otherwise(-1)
    shifted = F.char(
        F.pmod(F.ascii(F.substring(text, position, 1)) + delta, F.lit(ASCII_SIZE))
    )
    inserted = F.char(
        draws.integer(f"{salt} character", ord(FIRST_INSERTED), ord(LAST_INSERTED))
    )
    is_shift = draws.chance(f"{salt} kind", 0.5)
    edited = F.when(is_shift, F.overlay(text, shifted, position, 1)).otherwise(
        F.overlay(text, inserted, position, 0)
    )
    return F.when(
        draws.chance(salt, probability) & (F.length(text) > 1), edited
    ).otherwise(text)


def add_typos(
    rows: DataFrame,
    columns: Sequence[str],
    draws: KeyedRandom,
    probability: float = 0.1,
) -> DataFrame:
    """Inject typos into each of the string `columns` independently; see `with_typo`."""
    return rows.withColumns(
        {
            name: with_typo(F.col(name), draws, f"typo in {name}", probability)
            for name in columns
        }
    )


@dataclass(frozen=True)
class Uniform:
    """A uniform distribution from `low` to `high` with `decimals` decimal places.

    Values are formatted as strings if `unit` is set, and are null with probability `null_probability`.
    """

    low: int
    high: int
    decimals: int = 2
    unit: str | None = None
    null_probability: float = 0.03

    def draw(self, draws: KeyedRandom, salt: str) -> Column:
        scale = 10**self.decimals
        random_int = draws.integer(salt, self.low * scale, self.high * scale)
        value = random_int / scale
        if self.unit is not None:
            value = append_unit(
                (
                    value.cast(f"decimal(18,{self.decimals})")
                    if self.decimals
                    else random_int
                ),
                self.unit,
            )
        return F.when(~draws.chance(f"{salt} missing", self.null_probability), value)


def id_stride(rows: DataFrame, id_column: str) -> int:
    """Return the id offset between consecutive copies of a row: the maximum id plus 1."""
    return (rows.agg(F.max(id_column)).first()[0] or 0) + 1


def add_error_copies(
    rows: DataFrame,
    id_column: str,
    n_copies: int,
    errors: Mapping[str, Uniform],
    draws: KeyedRandom,
) -> DataFrame:
    """Return each original row (copy_no 0) plus `n_copies` copies with random values in the `errors` columns.

    Copy k offsets the id by k times `id_stride` to avoid collisions with the originals and the other copies.
    """
    stride = id_stride(rows, id_column)
    if abs(stride) * (n_copies + 1) > 2**63:
        raise OverflowError(f"{n_copies} copies would take {id_column} beyond 64 bits")
    copy_no = F.col("copy_no")
    copy_rng = KeyedRandom(draws.seed, [*draws.key, "copy_no"])
    updates = {
        name: F.when(copy_no == 0, F.col(name)).otherwise(error.draw(copy_rng, name))
        for name, error in errors.items()
    }
    updates[id_column] = F.col(id_column) + copy_no.cast("long") * stride
    return rows.withColumn(
        "copy_no", F.explode(F.sequence(F.lit(0), F.lit(n_copies)))
    ).withColumns(updates)
