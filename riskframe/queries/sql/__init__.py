"""DuckDB SQL reference implementations of the jobs, used to compute expected results in tests.

The queries put readability and correctness before speed: they sort whole groups and compare all
pairs. Each expects the input tables to be registered as views with the same names.
"""

import re
from importlib.resources import files

_WHITE_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def statement(name: str) -> str:
    """Load ``<name>.sql``, recursively replacing each ``${other}`` with the statement it names."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text("utf-8")
    sql = sql.replace("${space}", _WHITE_SPACE)
    return re.sub(r"\$\{([\w/]+)\}", lambda match: statement(match[1]), sql)
