import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtide.llm.batches import EncodedWords


@settings(database=None, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from("aé"), max_size=40), min_size=1, max_size=5),
    st.integers(1, 15),
)
def test_windows_respect_document_boundaries_and_share_ids_only_when_equal(
    texts, window_size
):
    expected, offset = {}, 0
    for words in texts:
        expected |= {
            offset + i: tuple(words[i : i + window_size])
            for i in range(len(words) - window_size + 1)
        }
        offset += len(words)

    starts, window_ids = EncodedWords.of(pa.array(map(" ".join, texts))).windows(
        window_size
    )
    assert starts.tolist() == list(expected)
    assert (
        len(set(window_ids))
        == len(set(expected.values()))
        == len(set(zip(window_ids, expected.values(), strict=True)))
    )
