"""metropanel: metro housing-market analytics on Spark DataFrames.

The package turns raw housing, labor, permit, demographic and sales feeds into a
monthly market panel, coverage audits and report tables for every market at once.

Layout:

- ``sources``   readers with declared schemas, atomic table publishing, report writers
- ``functions`` column expressions (ids, periods, money, rounding, display text)
- ``operators`` reusable DataFrame steps (crosswalk joins, reshaping, newest-row picks)
- ``plans``     the jobs themselves, one module per subject area
- ``streaming`` incremental versions of the loaders
"""

from metropanel.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
