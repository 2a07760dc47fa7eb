"""Row-level SQL expression builders.

Every function here takes and returns Spark SQL expression strings for use in ``selectExpr``,
``where`` or ``expr``. The expressions use only built-in functions, so they run entirely in the JVM.

Strings are used instead of ``Column`` objects because these expressions nest many lambdas, and each
``Column`` operation is a call into the JVM: a shredded table would need hundreds of them.
Lambda variables introduced by a helper start with an underscore to avoid shadowing
the caller's names.
"""
