"""Main text of pages. All pages are made up for the tests."""

import itertools
import random
import string

import numpy as np
import pytest

from gaugekit.llm import html_extraction, sample_pages


@pytest.fixture(scope="module")
def model():
    return html_extraction.train(sample_pages.labelled_pages())


@pytest.mark.parametrize("holder", ['<div class="{}">', '<main id="{}">', '<article class="{}">'])
def test_names_never_seen_in_training_do_not_hide_an_article(model, holder):
    rng = random.Random(5)
    body = f"<h1>Title</h1><p>{sample_pages.SENTENCE}</p><p>{sample_pages.SENTENCE} {sample_pages.SENTENCE}</p>"
    names = ["q" + "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(300)]
    close = holder.split()[0].replace("<", "</") + ">"
    pages = [f"<body><nav><a href='/'>Home</a></nav>{holder.format(n)}{body}{close}<footer>End</footer></body>" for n in names]
    expected = f"Title\n{sample_pages.SENTENCE}\n{sample_pages.SENTENCE} {sample_pages.SENTENCE}"
    assert set(html_extraction.main_texts(pages, model)) == {expected}


def test_marginals_equal_those_from_all_assignments(model):
    pages = [html_extraction.read_page(p) for p in ("<div class=menu><p>one</p><p>two <a>x</a></p></div>", "<main><h1>t</h1><aside>u</aside></main>", "")]
    forest = html_extraction._forest(pages, model.features)
    found = np.exp(html_extraction._marginals(forest, model)[0][:, 1])
    own = np.bincount(forest.node, model.words[forest.feature], len(forest.parent)) + forest.numbers @ model.numbers
    for start, end in itertools.pairwise(forest.starts):
        total, content = 0.0, np.zeros(end - start)
        for states in itertools.product((0, 1), repeat=end - start):
            edges = sum(model.edge[states[forest.parent[i] - start], states[i - start]] for i in range(start + 1, end))
            weight = np.exp(own[start:end] @ states + edges)
            total, content = total + weight, content + weight * np.array(states)
        assert found[start:end] == pytest.approx(content / total)
