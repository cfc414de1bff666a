"""Flatten nested columns with a known schema in a single projection."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from gustline.functions.flatten import SEPARATOR

_Getter = Callable[[Column], Column]


def flatten(df: DataFrame, prefix: str = "", separator: str = SEPARATOR) -> DataFrame:
    """Flatten structs and arrays into top-level columns, named as in `gustline.functions.flatten`.

    Structs don't distinguish null from missing fields, so array elements and colliding names
    resolve to the last non-null value, using schema order in place of document order.
    """
    candidates: dict[str, list[Column]] = {}
    row_struct = F.struct("*")
    for name, getter in _leaf_getters(df.schema, prefix, separator):
        candidates.setdefault(name, []).insert(0, getter(row_struct))
    return df.select(
        *(F.coalesce(*values).alias(name) for name, values in candidates.items())
    )


def _leaf_getters(
    data_type: DataType, name: str, separator: str
) -> Iterator[tuple[str, _Getter]]:
    """Yield each leaf's flattened name and a getter that extracts it from a `data_type` value."""
    match data_type:
        case StructType(fields=fields):
            for field in fields:
                path = separator.join([name, field.name]) if name else field.name
                for leaf, getter in _leaf_getters(field.dataType, path, separator):
                    yield leaf, _struct_field_getter(field.name, getter)
        case ArrayType(elementType=StructType() as element_type):
            for leaf, getter in _leaf_getters(element_type, name, separator):
                yield leaf, _array_element_getter(getter)
        case ArrayType():
            yield name + separator, _last_element
        case _:
            yield name, lambda value: value


def _struct_field_getter(field_name: str, getter: _Getter) -> _Getter:
    return lambda struct: getter(struct[field_name])


def _array_element_getter(getter: _Getter) -> _Getter:
    return lambda array: _last_element(F.array_compact(F.transform(array, getter)))


def _last_element(array: Column) -> Column:
    return F.try_element_at(array, F.lit(-1))
