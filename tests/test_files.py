"""XML files read by path: any block size gives the records of the whole document."""

from __future__ import annotations
from xshred.plans.orders import orders_in_folder

# Made-up documents with text that looks like a record boundary but is none.
DOCS = {
    "plain.xml": "<Orders>" + "".join(f'<Order ID="{i}"><Items><Item/></Items></Order>\n' for i in range(300)) + "</Orders>",
    "nested.xml": "<Orders>" + "".join(
        f'<Order ID="{i}"><RelatedOrders><Order ID="7"/>\n<Order ID="8">é</Order>\n<Order ID="9"/></RelatedOrders></Order>\n'
        for i in range(200)) + "</Orders>",
    "comment.xml": "<Orders><Order/>\n<!-- " + '<Order ID="0">x</Order>\n' * 200 + "--><Order>last</Order></Orders>",
    "sub/wrapped.xml": "<Orders><Batch>" + '<Order ID="1">x</Order>\n' * 150 + '<Order ID="2"><A>open</A></Batch><Batch>'
                       + '<Order ID="3"/>' * 50 + "</Batch></Orders>",
    "cut off+1.xml": '<Orders>' + '<Order ID="1">x</Order>' * 60 + '<Order ID="2"><Tags>',
    "starts.xml": '<Order ID="1"/>',
    "none.xml": "<Orders/>",
    "empty.xml": "",
}


def test_orders_of_a_folder(spark, tmp_path):
    (tmp_path / "a").mkdir()
    (tmp_path / "a" / "1.xml").write_text(
        '<Orders><Order OrderID=" 5 "><OrderItems><Item/><Item/></OrderItems></Order><Order OrderID="6"><A></Order></Orders>')
    rows = orders_in_folder(spark, str(tmp_path)).orderBy("ordinal").collect()
    assert [tuple(r) for r in rows] == [("a/1.xml", 1, 5, 2, False), ("a/1.xml", 2, None, 0, True)]
