"""Record boundaries on hand-written documents, including the odd cases."""

from __future__ import annotations

import time

from xshred.operators import tokenizer
from xshred.operators.normalize import canonical


def records(doc: str, tag: str = "Order") -> list[tuple[str, bool]]:
    scan = tokenizer.scan_piece(doc, tag, True)
    return [(doc[s:e], cut or not tokenizer.is_wellformed(doc[s:e])) for s, e, cut in scan.records]


def test_outermost_records_and_nested_same_name():
    doc = ('<?xml version="1.0"?><Orders><Order ID="1"><RelatedOrders><Order ID="9"/></RelatedOrders>'
           '</Order><Order ID="2"><X><Order ID="8"></Order></X></Order></Orders>')
    found = records(doc)
    assert [r for r, _ in found] == [
        '<Order ID="1"><RelatedOrders><Order ID="9"/></RelatedOrders></Order>',
        '<Order ID="2"><X><Order ID="8"></Order></X></Order>',
    ]
    assert not any(bad for _, bad in found)


def test_comments_cdata_and_similar_names_are_not_boundaries():
    doc = ('<Orders><!-- <Order ID="0">placeholder</Order> --><OrderItems/>'
           '<Order ID="1"><Notes><![CDATA[</Order> <Order> & "q"]]></Notes></Order></Orders>')
    found = records(doc)
    assert len(found) == 1
    assert found[0][0].startswith('<Order ID="1">') and not found[0][1]


def test_self_closing_record_and_wrapper():
    doc = '<Orders><Batch><Order ID="1"/><Order ID="2">x</Order></Batch></Orders>'
    assert [r for r, _ in records(doc)] == ['<Order ID="1"/>', '<Order ID="2">x</Order>']


def test_missing_end_tag_is_cut_at_next_record_and_root_end():
    doc = '<Orders>\n<Order ID="1"><Tags/>\n<Order ID="2">ok</Order>\n<Order ID="3"><A>x</A>\n</Orders>'
    found = records(doc)
    assert [bad for _, bad in found] == [True, False, True]
    assert found[0][0] == '<Order ID="1"><Tags/>\n'
    assert found[2][0] == '<Order ID="3"><A>x</A>\n'


def test_malformed_record_costs_one_row():
    # made-up malformed records for the test: an unescaped & and an unquoted attribute
    doc = '<Orders><Order ID="1">a & b</Order><Order ID=2>x</Order><Order ID="3">c</Order></Orders>'
    assert [bad for _, bad in records(doc)] == [True, True, False]


def test_truncated_document_ends_last_record():
    doc = '<Orders><Order ID="1">a</Order><Order ID="2"><Tags>'
    found = records(doc)
    assert [bad for _, bad in found] == [False, True]


def test_piece_that_ends_inside_a_comment_reports_it():
    piece = '<Order ID="1"/><!-- <Order ID="2"></Order>'
    assert tokenizer.scan_piece(piece, "Order", False).end_state == tokenizer.IN_MARKUP
    piece = '<Order ID="1"><RelatedOrders><Order ID="2"></Order>'
    assert tokenizer.scan_piece(piece, "Order", False).end_state == tokenizer.IN_RECORD


def test_root_attributes_are_decoded_without_namespace_declarations():
    tag = '<Orders batchId="B1" note="R&amp;D &lt;x&gt;" xmlns="urn:x" xmlns:p="urn:p">'
    assert tokenizer.start_tag_attributes(tag) == {"batchId": "B1", "note": "R&D <x>"}


def test_skeleton_report():
    assert tokenizer.skeleton_report('<?xml version="1.0"?><R><Order/></R>\n<!-- end -->', "R") == (
        True, False, True)
    assert tokenizer.skeleton_report("<R><Order/>", "R") == (False, False, False)
    assert tokenizer.skeleton_report("", None) == (False, False, False)


def test_canonical_form():
    xml = ('<Order b="1" a="x&amp;y"><!-- c --><Notes><![CDATA[<f> & "q" \'s]]></Notes>'
           '<Tags>\n  <Tag/>\n</Tags></Order>')
    assert canonical(xml) == (
        '<Order b="1" a="x&amp;y"><Notes>&lt;f&gt; &amp; &quot;q&quot; &apos;s</Notes>'
        '<Tags><Tag></Tag></Tags></Order>')
    assert canonical("<Order>") is None


def test_a_wrong_end_tag_inside_a_record_costs_one_record():
    broken = '<Order OrderID="1"><A>x</B><R><Order OrderID="9"/></R></Order>'
    doc = f'<Orders>{broken}<Order OrderID="2"/></Orders>'
    scan = tokenizer.scan_piece(doc, "Order", True)
    assert [doc[a:b] for a, b, _ in scan.records] == [broken, '<Order OrderID="2"/>']


def test_a_wrapper_of_an_earlier_piece_still_ends_a_record():
    head = '<?xml version="1.0"?><Orders><!-- <X> --><Info><Sent/></Info><Batch><Order/><Late>'
    assert tokenizer.scan_piece(head, "Order", True).wrappers == ["Orders", "Batch"]
    piece = '<Order><A>x</A></Batch></Orders>'
    scan = tokenizer.scan_piece(piece, "Order", False, ["Orders", "Batch"])
    assert scan.records == [(0, len("<Order><A>x</A>"), True)]
    assert tokenizer.scan_piece(piece, "Order", False).strays == {"Batch", "Orders"}


def test_plain_records_are_checked_once_and_others_by_their_tokens():
    # made-up records: an end tag in a comment, one of the same name inside, and an unclosed one
    doc = ('<Orders><Order ID="1"><A/></Order><Order ID="2"><!-- </Order> --></Order>'
           '<Order ID="3"><B><Order ID="9"/></B></Order><Order ID="4"><A><Order ID="5">x</Order ></Orders>')
    scan = tokenizer.scan_piece(doc, "Order", True)
    assert [doc[s:e] for s, e, _ in scan.records] == [
        '<Order ID="1"><A/></Order>', '<Order ID="2"><!-- </Order> --></Order>',
        '<Order ID="3"><B><Order ID="9"/></B></Order>', '<Order ID="4"><A><Order ID="5">x</Order >']
    assert [s in scan.sound for s, _, _ in scan.records] == [True, False, False, False]


def test_missing_end_tags_do_not_slow_the_scan():
    doc = "<Orders>" + '<Order ID="1"><A>x</A>' * 60_000 + '<Order ID="2"></Order></Orders>'
    began = time.process_time()
    assert len(tokenizer.scan_piece(doc, "Order", True).records) == 60_001
    assert time.process_time() - began < 10
