import pytest

#: Texts made up for the tests: nulls, empties, ties, repeats, non-ASCII and odd white space.
ODD_TEXTS = [
    None, "", " ", "\n\n", "one", "One two\nOne two\n\n one two", "a b c d e f g h i j k",
    "x y z x y z x y z x y z x y z", "é ü　ß   日本語 текст", "# $ % & | < > * #", "tab\tfeed\x0cline\x0bend\r\n",
    "a b c d e f g h i j k", "same line\nother\nsame line\nsame line \n" * 3, "end ", " start", "double  space   triple",
    "it's 12,345 words' don't they'll", "퟿ emoji 😀😀 z̈", "w" * 5000, "long text " * 9000,
]


@pytest.fixture(scope="session")
def odd_texts():
    return list(ODD_TEXTS)
