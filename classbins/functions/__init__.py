"""Column expressions that run entirely in the JVM.

Expressions that grow with the number of features, classes or cuts are built as SQL strings. A
string reaches the JVM in one Py4J call, whereas each ``Column`` operator takes about a dozen.
"""
