"""Hand-written HTML pages modelled on common site types, with the main text labelled. All content is synthetic."""

from tests.llm.made_up import make_text

A, B, C, D, E = (
    make_text(num_words, 7000 + num_words) + "." for num_words in (70, 45, 28, 55, 18)
)
MAIN, OTHER = "data-main=1", "data-main=0"
LIST_ITEMS_HTML = "".join(
    f"<li class='item n{n}'><a class=lnk href=/{n}>{make_text(2, n)}</a></li>"
    for n in range(6)
)

SITES = {
    "blog": f"""<div id=page class='hfeed site'><a class=skip-link href=#c>Skip to content</a>
        <header id=masthead><p class=site-title><a href=/>Notes</a></p><p class=site-description>{E}</p>
        <nav><ul>{LIST_ITEMS_HTML}</ul></nav></header><div id=content><div id=primary><main>
        <article class='post-12 post type-post'><header class=entry-header><h1 class=entry-title {MAIN}>On kettles</h1>
        </header><div class=entry-content {MAIN}><p>{A}<p>{B}<h2 id=part>Second thoughts</h2><p>{C}</div>
        <footer class=entry-footer><span class=cat-links>Posted in <a href=/k>kitchen</a></span></footer></article>
        <div id=comments><h2>2 thoughts</h2><ol><li><article class=comment-body><p>{D}</article></ol></div></main></div>
        <div id=secondary class=widget-area><section><h2>Archives</h2><ul>{LIST_ITEMS_HTML}</ul></section></div></div></div>""",
    "newspaper": f"""<div role=dialog><p>{E}</p><button>Agree</button></div><div class=topbar><ul>{LIST_ITEMS_HTML}</ul></div>
        <div class=row><div class=col-8><div class=story {MAIN}><h1 class=headline>Bridge opens again</h1>
        <p class=standfirst>{C}<div class=share-tools {OTHER}><a href=/m>Mail</a> <a href=/p>Print</a></div>
        <div itemprop=articleBody><p>{A}<div class='slot ad-mid' {OTHER}>Advertisement</div><p>{B}<p>{D}</div></div>
        </div><div class=col-4><h3>Most read</h3><ol>{LIST_ITEMS_HTML}</ol></div></div><div class=legal>© Made-up Post</div>""",
    "manual": f"""<div class=wrap><div role=navigation><h3>Contents</h3><ul>{LIST_ITEMS_HTML}</ul></div>
        <div role=main class=document {MAIN}><section id=setup><h1>Setting up</h1><p>{B}
        <div class=highlight><pre>run <span class=k>fast</span> now</pre></div>
        <section id=options><h2>Options</h2><p>Use <code class=literal>speed</code> for {C}</p>
        <ul><li><p>{E}</p></li></ul></section></section></div></div><div class=footer>Built by hand.</div>""",
    "encyclopedia": f"""<div id=head><ul>{LIST_ITEMS_HTML}</ul></div><div id=content {MAIN}><h1 id=first>Lomi river</h1>
        <div id=bodyContent><p>The <b>Lomi</b> is a <a href=/r class=redirect>river</a> that {A}
        <h2><span class=headline>Course</span></h2><p>{D}<h2><span class=headline>History</span></h2><p>{B}</div></div>
        <div id=panel><ul>{LIST_ITEMS_HTML}</ul></div><div id=footer><ul><li>{E}</ul></div>""",
    "old table": f"""<center><table><tr><td colspan=2><font size=5>My corner</font><tr><td width=120>
        <a href=/a>Home</a><br><a href=/b>Links</a><br><a href=/c>Guestbook</a><td {MAIN}><h2>My trip</h2>{A}<br><br>{B}
        <br><br>{C}<tr><td colspan=2><small>© Somebody</small></table></center>""",
    "application": f"""<app-root><app-navbar><a href=/>Start</a> <a href=/in>Sign in</a></app-navbar>
        <div class='flex mx-auto'><div class='px-4 py-8' {MAIN}><h1 class='font-bold mb-2'>Release notes</h1>
        <p class=mt-4>{A}</p><p class=mt-4>{C}</p><p class=mt-4>{D}</p></div></div>
        <app-footer><p>{E}</p></app-footer></app-root>""",
    "recipe": f"""<header><a href=/>Pots</a><form><input><button>Find</button></form></header>
        <ol class=breadcrumb>{LIST_ITEMS_HTML}</ol><main><article {MAIN}><h1>Plain soup</h1><p>{B}<h2>You need</h2>
        <ul><li>2 onions<li>1 litre of water<li>Salt</ul><h2>Steps</h2><ol><li>{C}<li>{E}</ol></article>
        <section class=newsletter><h2>Hungry for more?</h2><p>{D}</section></main><footer>© Pots</footer>""",
    "agency": f"""<div id=alert-bar><p>{E}</div><div id=top><a href=/>Office of Lanes</a><ul>{LIST_ITEMS_HTML}</ul></div>
        <div class=container><div class=left-nav><ul>{LIST_ITEMS_HTML}</ul></div><div id=main-content {MAIN}>
        <h1>Apply for a permit</h1><p>{C}<h2>Fees</h2><table><tr><th>Kind<th>Fee<tr><td>Small lane<td>12</table>
        <h2>How long it takes</h2><p>{B}</div></div><div role=contentinfo><ul>{LIST_ITEMS_HTML}</ul></div>""",
    "letter": f"""<div class=sticky><a href=/>Weekly Pebble</a><a href=/s>Subscribe</a></div><article>
        <div class=post-header><h1 {MAIN}>Issue nine</h1></div><div class=markup {MAIN}><p>{A}<hr><p>{E}
        <div class=subscribe-widget {OTHER}><p>Get the next one by mail.</p><form><input></form></div><p>{D}</div>
        </article><div class=discussion><div><a href=/u>reader</a><p>{B}</div></div>""",
    "interview": f"""<header><nav><ul>{LIST_ITEMS_HTML}</ul></nav></header><section class=layout><div class=text {MAIN}>
        <h2>Five questions</h2><p><strong>Why now?</strong><p>{D}<p><strong>And then?</strong><p>{A}</div>
        <aside><h4>About us</h4><p>{B}</aside></section><footer><p>{E}</footer>""",
}
