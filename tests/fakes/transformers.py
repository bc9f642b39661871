"""Fake pretrained pipeline whose negative score is the fraction of tokens equal to 'bad'."""

import re


class FakeTokenizer:
    def __call__(self, text, **kwargs):
        return {"offset_mapping": [match.span() for match in re.finditer(r"\S+", text)]}

    def num_special_tokens_to_add(self):
        return 2


class FakeClassifier:
    tokenizer = FakeTokenizer()

    def __call__(self, inputs, batch_size, truncation, max_length):
        assert batch_size in (16, 64) and truncation
        truncated_inputs = [text.split()[: max_length - 2] for text in inputs]
        negative_scores = [
            tokens.count("bad") / max(len(tokens), 1) for tokens in truncated_inputs
        ]
        return [
            [
                {"label": "Negative", "score": score},
                {"label": "Positive", "score": 1 - score},
            ]
            for score in negative_scores
        ]


def pipeline(task, **kwargs):
    return FakeClassifier()
