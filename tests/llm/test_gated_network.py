"""The recurrent network: gradients by differences, scores word by word, and what it learns."""

import tracemalloc

import numpy as np

from foldscope.llm.gated_network import GatedNetwork


def double(net):
    net.weights = {name: w.astype(np.float64) for name, w in net.weights.items()}
    return net


def test_gradients_equal_differences():
    rng = np.random.default_rng(3)
    net = double(GatedNetwork(np.array([50, 30, 20, 9, 8, 7, 3, 2, 1.0]), state=4))
    for w in net.weights.values():
        w += rng.normal(0, 0.5, w.shape)
    read, target = rng.integers(0, 9, (2, 6, 3))
    starts, state = rng.random((6, 3)) < 0.2, rng.normal(0, 1, (3, 4))
    _, gradients, _ = net.gradients(read, target, starts, state)
    inputs = np.zeros_like(net.weights["inputs"])
    np.add.at(inputs, read.ravel(), gradients["inputs"])
    for name, g in (gradients | {"inputs": inputs}).items():
        for _ in range(25):
            at = tuple(rng.integers(0, s) for s in g.shape)
            found = []
            for delta in (1e-5, -2e-5):
                net.weights[name][at] += delta
                found.append(net.gradients(read, target, starts, state)[0])
            net.weights[name][at] += 1e-5
            assert abs((found[0] - found[1]) / 2e-5 - g[at]) < 1e-5, name


def test_score_equals_word_by_word_and_probabilities_add_up():
    rng = np.random.default_rng(4)
    net = GatedNetwork(np.arange(40, 0, -1.0))
    for w in net.weights.values():
        w += rng.normal(0, 0.3, w.shape).astype(np.float32)
    docs = [rng.integers(0, 40, n) for n in (1, 7, 30, 7, 2)]
    expected = []
    for doc in docs:
        state, total = np.zeros((1, net.size), np.float32), 0.0
        for read, word in zip([5, *doc[:-1]], doc):
            state = net.step(np.array([read]), state)[0]
            each = net.predict(np.repeat(state, 40, axis=0), np.arange(40))
            assert abs(np.exp(each).sum() - 1) < 1e-4
            total += each[word]
        expected.append(total)
    got = net.score(np.concatenate(docs), np.array([len(d) for d in docs]), end=5, window_words=20)
    assert np.allclose(got, expected, atol=1e-3)


def test_learns_an_order_that_counts_do_not_show():
    rng = np.random.default_rng(5)
    docs = [np.r_[(np.arange(30) + rng.integers(1, 12)) % 12 + 1, 0] for _ in range(600)]
    words, sizes = np.concatenate(docs), np.array([len(d) for d in docs])
    starts = np.zeros(len(words), bool)
    starts[np.cumsum(sizes) - sizes] = True
    net = GatedNetwork(np.sort(np.bincount(words))[::-1].astype(float))
    before = net.score(words[:310], sizes[:10], end=0).sum()
    net.learn(words[310:], starts[310:], passes=3)
    assert net.score(words[:310], sizes[:10], end=0).sum() > before / 3


def test_an_update_stays_in_single_precision():
    net = GatedNetwork(np.arange(20_000, 0, -1.0))
    read, gradients = np.arange(64), {name: np.ones_like(w) for name, w in net.weights.items()}
    gradients["inputs"] = np.ones((64, 3 * net.size), np.float32)
    tracemalloc.start()
    net._update(gradients, read)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2.5 * net.weights["words"].nbytes  # copies in double precision take twice the room each
