"""Labelled pages that the main-text model learns from by default. They are made up:
each shows one common layout. ``data-main`` marks an element and what lies in it as
main text (1) or not (0), until an inner element says otherwise."""

LONG = "The council met on Tuesday to discuss the new bridge, and several members asked for more time to read the report before any vote. "
LINE = "The new bridge will cost more than the town had planned for it."
MENU = "".join(f'<li><a href="/{x}">{x}</a></li>' for x in ("Home", "News", "Sport", "Contact"))
HEAD = "<head><title>Bridge vote delayed</title><script>var a=1;</script></head>"

PAGES = (
    f"""<html>{HEAD}<body><nav><ul>{MENU}</ul></nav><div class="ad">Buy new shoes today and save half.</div>
    <article data-main="1"><h1>Bridge vote delayed</h1><p>{LONG * 2}</p><p>Not yet.</p><p>{LONG}</p><ul><li>More time</li><li>Lower cost</li></ul>
    <p>So.</p></article><footer>&copy; 2026 Example. All rights reserved.</footer></body></html>""",
    f"""<html>{HEAD}<body><header class="site-header"><h2>Example Times</h2><form class="search"><label>Search</label></form></header>
    <div class="cookie-notice consent banner"><p>We use cookies to make this site better. By using it you agree to our terms and our policy.</p></div>
    <main data-main="1"><div class="article-body content"><h1>Bridge vote delayed</h1><p>{LONG}</p><blockquote>We need facts.</blockquote><p>{LONG * 2}</p>
    <table><tr><td>Cost</td><td>12 million</td></tr></table><div class="share social" data-main="0"><a href="/s">Share</a> <a href="/t">Post</a></div>
    <div class="advert ad sponsored promo" data-main="0"><p>Sponsored: the best phones of the year, now at a lower price.</p></div></div></main>
    <aside class="sidebar related"><h3>Related</h3><ul>{MENU}</ul><p>{LONG}</p></aside><footer class="site-footer"><p>About us, imprint and privacy.</p></footer></body></html>""",
    f"""<html>{HEAD}<body><div id="menu" class="navbar navigation"><ul>{MENU}</ul></div><div id="content" class="post entry" data-main="1">
    <h1>Bridge vote delayed</h1><div class="entry-content text"><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><pre>x = 1</pre></div></div>
    <div id="comments" class="comments comment-list"><h3>3 comments</h3><div class="comment"><p>I think that this is a very good idea, and it should have come years ago. {LONG}</p></div>
    <div class="comment reply"><p>Agreed.</p></div><form><label>Your name</label><button>Send</button></form></div>
    <div class="newsletter subscribe popup modal"><p>Sign up for our letter and get the news every morning.</p></div></body></html>""",
    f"""<html>{HEAD}<body><div class="breadcrumb breadcrumbs"><a href="/">Home</a> <a href="/news">News</a></div><section class="story" data-main="1"><h2>Bridge vote delayed</h2>
    <p>{LONG * 3}</p><h3>What is next</h3><p>{LONG}</p><figure><figcaption>The old bridge.</figcaption></figure></section>
    <section class="comments discussion responses" id="disqus"><article class="comment"><p>{LONG}</p></article><article class="comment"><p>No.</p></article></section>
    <div class="widget tags meta pagination"><a href="/2">Next page</a></div><div class="footer copyright legal">All rights reserved.</div></body></html>""",
    f"""<html>{HEAD}<body><div><a href="/">Home</a> <a href="/a">About</a> <a href="/b">Blog</a></div><div data-main="1"><p>{LONG * 2}</p><p>{LONG * 2}</p><p>{LONG}</p><p>Maybe.</p></div>
    <div><a href="/x">Imprint</a> <a href="/y">Privacy</a></div></body></html>""",
    f"""<html>{HEAD}<body><header><nav>{MENU}</nav></header><div role="banner" class="top notice alert"><p>This shop closes early on Friday this week.</p></div><article class="post" data-main="1">
    <p>{LONG}</p><p>{LONG}</p><section class="comments" data-main="0"><h4>Comments</h4><p>First! {LONG}</p><p>Me too.</p></section></article>
    <aside><p>{LONG}</p><ul>{MENU}</ul></aside><footer><ul>{MENU}</ul><p>Made by Example.</p></footer></body></html>""",
    f"""<html>{HEAD}<body><main data-main="1"><h1>Bridge vote delayed</h1><div class="content"><p>{LONG}</p><p>Later.</p>
    <form data-main="0"><p>Your email</p><label>Email</label></form><aside data-main="0"><p>Read next: {LONG}</p></aside>
    <div class="newsletter signup" data-main="0"><p>Subscribe to our letter now.</p></div><nav data-main="0"><a href="/2">Next</a></nav>
    <p>{LONG}</p></div><footer data-main="0"><p>Written by the city desk.</p></footer><form class="contact" data-main="0"><p>Write to us.</p></form></main></body></html>""",
    *(
        f"""<html>{HEAD}<body><nav><ul>{MENU}</ul></nav><div class="ad">{advert}</div><article data-main="1"><h1>{title}</h1>{text}</article>
        <footer><p>&copy; Example. {advert}</p></footer></body></html>"""
        for advert, title, text in (
            ("Cheap flights.", "Closed today", "<p>Closed today.</p>"),
            ("New shoes, now at half their price in every shop of the town.", "Rain", "<p>Rain.</p><p>More rain.</p><p>Sun.</p>"),
            ("Win.", "Short notes on a long day", "<p>Tea at four.</p><ul><li>Milk</li><li>Sugar</li></ul>"),
            ("Save now.", "One line", f"<p>{LINE}</p>"),
            ("Save now.", "Some lines", f"<p>{LINE}</p><p>{LINE}</p><p>{LINE} It opens soon.</p>"),
            ("Try it.", "More on this", f'<p>{LONG}</p><p><a href="/r">{LINE}</a></p><p>Also: <a href="/q">{LINE}</a></p>'),
            ("Try it.", "A link", f'<p>{LINE}</p><p>See <a href="/r">the whole report of the council on the bridge</a>.</p><p>{LINE}</p>'),
        )
    ),
    *(
        f"""<html>{HEAD}<body><article class="{kind}" data-main="1"><h1>Bridge vote delayed</h1><p>{LINE}</p><p>Soon.</p>
        <div class="comments" data-main="0"><p>{remark}</p><div class="comment"><p>{remark} {LINE}</p><p>{remark}</p></div></div></article></body></html>"""
        for kind, remark in (("post", "What a good idea."), ("story", "I like it, but who pays?"), ("entry", "First!"))
    ),
    *(f'<html>{HEAD}<body data-main="1"><nav data-main="0"><ul>{MENU}</ul></nav><h1>Bridge vote delayed</h1>{text}<footer data-main="0"><p>Made by Example.</p><p>Terms, privacy and contact.</p><p>Our shops</p></footer></body></html>' for text in (f"<p>{LINE}</p>" * 4, f"<p>{LONG}</p><p>{LINE}</p>")),
)
