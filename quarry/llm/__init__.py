"""Operators that turn raw documents into training data for language models.

Every operator takes and returns DataFrames.  Beside it stands a query function of
(spark, folder of tables) that applies it to the whole ``documents`` or ``pages`` table.
"""

from quarry.session import ship_library_code

ship_library_code()
