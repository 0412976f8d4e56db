# Texts that tend to break text code. All made up for the tests.
ODD_TEXTS = [None, "", " ", "\n\n", "word", "one two three", "Ünï cödé " * 5, "\x1cA\x85B\xa0C", "<|endoftext|> x<|endoftext|>",
             "a" * 70_000, "no-space" * 9_000, "same line\n" * 12, "tab\tand\x0bfeed\x0c end", "é ́x", "😀 " * 30]
